"""SentencePiece encoding by N-best segmentation, and exact decoding.

The pieces that match a text form a lattice whose paths are its segmentations;
a path's score is the sum of its pieces' scores. A forward Viterbi pass gives
the best score up to every position. These are exact heuristics for an A* search
that walks back from the end, so complete paths come out best first. No piece
crosses from a word into the space behind it, so texts are searched word by word
and the words' alternatives are combined into the N best segmentations of the
whole text. What a word's second choice loses shows which words can depart from
their best one; the forward pass finds it for many new words at a time.

Characters that no piece covers become byte pieces, spaces are kept as they are,
and one space is put in front of the text, as the model files expect. Decoding
the ids gives back exactly the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from math import inf
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Entries, and characters in them, of a task's cache of segmented words before a new one starts. The last one is kept.
CACHE_WORDS, CACHE_CHARACTERS = 300_000, 10_000_000
#: Documents that a task encodes before it passes them on.
SLICE = 64
#: New words up to this length are searched together if all their characters come before ``LETTERS``.
SHORT, LETTERS = 32, 0x250
_UNIT = re.compile(r" *[^ ]+| +")
#: A word with signs behind it. Where no piece crosses that border, the two are segmented, and remembered, apart.
_WORD_AND_SIGNS = re.compile(r"( *[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]+)")


class Pieces:
    """The vocabulary of a SentencePiece model file, with encoder and decoder."""

    def __init__(self, model_file: str, n_best: int = 2) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        self.n_best = n_best
        self.score: dict[str, tuple[float, int]] = {}
        self.byte_id = [-1] * 256
        self.bytes_of: list[bytes] = []
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.byte_id[int(piece[1:-1], 16)] = k
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                self.bytes_of.append(b"")
            else:
                text = piece.replace("▁", " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {piece!r} crosses a word's end")
                self.score[text] = (model.get_score(k), k)
                self.bytes_of.append(text.encode())
        if min(self.byte_id) < 0:
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        #: Pieces by their characters, one dictionary a character; a piece stands under "" where it ends.
        self.tree: dict = {}
        for text, piece in self.score.items():
            node = self.tree
            for character in text:
                node = node.setdefault(character, {})
            node[""] = piece[0], piece[1:]
        self.signs_apart = not any(_WORD_AND_SIGNS.search(text) for text in self.score)
        usual = [s for s, _ in self.score.values() if s > -1e8]
        #: Score of each byte piece: worse than any usual piece.
        self.byte_score = min(usual) - 10
        self._flatten()
        #: Per word: ids of the best segmentation (4 bytes each), its score, and what the second choice loses.
        self.cache: dict[str, tuple[bytes, float, float]] = {}
        self.older: dict[str, tuple[bytes, float, float]] = {}
        self.cached_characters = 0

    def _flatten(self) -> None:
        """The tree as arrays: the node behind a node and a character (0: none), and each node's score and piece.

        Characters are numbered from 1. ASCII ones that no piece covers stand for their byte piece.
        """
        ascii_ = [chr(b) for b in range(128)]
        letters = ascii_ + sorted(c for c in self.score if len(c) == 1 and 128 <= ord(c) < LETTERS)
        number = {c: k for k, c in enumerate(letters, 1)}
        self.letter = np.zeros(LETTERS + 1, dtype=np.int32)
        self.letter[[ord(c) for c in letters]] = range(1, len(letters) + 1)
        root = {c: {"": (self.byte_score, (self.byte_id[ord(c)],))} for c in ascii_}
        root = {c: root.get(c, {}) | self.tree.get(c, {}) for c in letters}
        nodes, behind = [root], []
        for at, node in enumerate(nodes):  # grows on the way
            for c, child in node.items():
                if c in number:
                    behind.append((at, number[c], len(nodes)))
                    nodes.append(child)
        self.behind = np.zeros((len(nodes), len(letters) + 1), dtype=np.min_scalar_type(len(nodes)))
        above, characters, below = np.array(behind).T
        self.behind[above, characters] = below
        self.node_score = np.array([node[""][0] if "" in node else -inf for node in nodes])
        self.node_piece = np.array([node[""][1][0] if "" in node else -1 for node in nodes], dtype="<i4")

    def segment(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n_best`` best segmentations of one word as (score, ids), best first."""
        n_best, size = self.n_best, len(word)
        best = [0.0] + [-inf] * size
        # For each end, the ways into it: (best score up to it, start, piece's score, ids).
        ways: list[list[tuple]] = [[] for _ in range(size + 1)]
        for start in range(size):
            so_far, node, end = best[start], self.tree, start
            for character in word[start:]:
                node = node.get(character)
                if node is None:
                    break
                end += 1
                if "" in node:
                    score, ids = node[""]
                    total = so_far + score
                    ways[end].append((total, start, score, ids))
                    if total > best[end]:
                        best[end] = total
            if "" not in self.tree.get(word[start], ()):
                data = word[start].encode("utf-8", "surrogatepass")
                score = self.byte_score * len(data)
                ways[start + 1].append((so_far + score, start, score, tuple([self.byte_id[b] for b in data])))
                best[start + 1] = max(best[start + 1], so_far + score)
        found: list[tuple[float, tuple[int, ...]]] = []
        # Entries: minus the score of the best whole path, a tie breaker, position, and score and pieces behind it.
        heap: list[tuple] = [(-best[-1], 0, size, 0.0, None)]
        count = 0
        while heap and len(found) < n_best:
            total, _, at, behind, path = heappop(heap)
            while at:  # the best way on keeps the path's total, so it is followed at once; the others wait
                into = ways[at]
                if len(into) > 1:
                    into.sort(reverse=True)
                    for so_far, start, score, ids in into[1:n_best]:
                        count += 1
                        heappush(heap, (-(so_far + behind), count, start, score + behind, (ids, path)))
                _, at, score, ids = into[0]
                behind += score
                path = ids, path
            ids = ()
            while path is not None:
                ids += path[0]
                path = path[1]
            found.append((-total, ids))
        return found

    def _search(self, words: list[str]) -> None:
        """Remember new words: ids of the best segmentation, its score, and what the second choice loses."""
        short = [word for word in words if len(word) <= SHORT]
        sizes = np.fromiter(map(len, short), int, len(short))
        characters = np.frombuffer("".join(short).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        text = np.zeros((len(short), SHORT + 1), dtype=np.int32)
        text[np.arange(SHORT + 1) < sizes[:, None]] = self.letter[np.minimum(characters, LETTERS)]
        plain = np.count_nonzero(text, axis=1) == sizes
        for word in [word for word in words if len(word) > SHORT] + [short[k] for k in np.flatnonzero(~plain)]:
            choices = self.segment(word)
            loss = choices[0][0] - choices[1][0] if len(choices) > 1 else inf
            self.cache[word] = pack(f"<{len(choices[0][1])}i", *choices[0][1]), choices[0][0], loss
        short, sizes, text = [short[k] for k in np.flatnonzero(plain)], sizes[plain], np.ascontiguousarray(text[plain].T)
        # For each end and word: the scores of the best and second way into it, and the best one's start and piece.
        best, second = np.full((2, SHORT + 2, len(short)), -inf)
        came, piece = np.zeros((2, SHORT + 2, len(short)), dtype="<i4")
        best[0] = 0
        for start in range(max(sizes, default=0)):
            at, end = np.flatnonzero(text[start]), start
            so_far, node = best[start, at], np.zeros(len(at), dtype=np.int32)
            while len(at):
                node = self.behind[node, text[end, at]]
                on = np.flatnonzero(node)
                at, so_far, node, end = at[on], so_far[on], node[on], end + 1
                ends = np.flatnonzero(self.node_piece[node] >= 0)
                word, total = at[ends], so_far[ends] + self.node_score[node[ends]]
                before = best[end, word]
                second[end, word] = np.maximum(second[end, word], np.minimum(before, total))
                better = total >= before  # of equal ways, the one with the shortest last piece
                word = word[better]
                best[end, word], came[end, word], piece[end, word] = total[better], start, self.node_piece[node[ends[better]]]
        ids, counts, loss = np.zeros((len(short), SHORT), dtype="<i4"), np.zeros(len(short), dtype=int), np.full(len(short), inf)
        at, end, step = np.arange(len(short)), sizes, SHORT
        while len(at):
            step -= 1
            ids[at, step] = piece[end, at]
            counts[at] += 1
            loss[at] = np.minimum(loss[at], best[end, at] - second[end, at])
            end = came[end, at]
            at, end = at[end > 0], end[end > 0]
        data, row = ids.tobytes(), 4 * SHORT
        found = zip(short, counts.tolist(), best[sizes, np.arange(len(short))].tolist(), loss.tolist())
        for stop, (word, count, score, lost) in enumerate(found, 1):
            self.cache[word] = data[stop * row - 4 * count:stop * row], score, lost

    def _remember(self, words: set[str]) -> None:
        """See that the cache holds these words."""
        if len(self.cache) > CACHE_WORDS or self.cached_characters > CACHE_CHARACTERS:
            self.older, self.cache, self.cached_characters = self.cache, {}, 0
        cache, older, new, joined = self.cache, self.older, set(), []
        for word in words.difference(cache):
            self.cached_characters += len(word)
            if word in older:
                cache[word] = older[word]
                continue
            parts = _WORD_AND_SIGNS.fullmatch(word) if self.signs_apart else None
            if parts:
                joined.append((word, *parts.groups()))
            new.update(parts.groups() if parts else (word,))
        for word in new:
            if word in older:
                cache[word] = older[word]
        self._search(list(new.difference(cache)))
        for word, front, signs in joined:
            (ids, score, loss), (more, added, other) = cache[front], cache[signs]
            cache[word] = ids + more, score + added, min(loss, other)

    def encode(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """For each text its ``n_best`` best segmentations as (score, ids), best first."""
        split = [_UNIT.findall(" " + text) if text else [] for text in texts]
        self._remember(set().union(*split))
        return [self._segmentations(words) for words in split]

    def segmentations(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The ``n_best`` best segmentations of one text as (score, ids), best first."""
        return self.encode([text])[0]

    def _segmentations(self, words: list[str]) -> list[tuple[float, np.ndarray]]:
        """The ``n_best`` best segmentations of a text's words.

        Only the ``n_best - 1`` words that lose least by their second choice can
        depart from their best one.
        """
        cached = [self.cache[word] for word in words]
        losses = [word[2] for word in cached]
        if self.n_best == 2:
            places = [losses.index(min(losses))] if losses else []
        else:
            places = nsmallest(self.n_best - 1, range(len(words)), key=losses.__getitem__)
        choices = {k: self.segment(words[k]) for k in places if losses[k] < inf}
        places, first = list(choices), (0,) * len(choices)
        heap, seen, out = [(-sum([word[1] for word in cached]), first)], {first}, []
        ids = [word[0] for word in cached]
        while heap and len(out) < self.n_best:
            cost, choice = heappop(heap)
            for k, c in zip(places, choice):
                ids[k] = pack(f"<{len(choices[k][c][1])}i", *choices[k][c][1])
            out.append((-cost, np.frombuffer(b"".join(ids), dtype="<i4")))
            for j, k in enumerate(places):
                n = choice[j] + 1
                after = choice[:j] + (n,) + choice[j + 1:]
                if n < len(choices[k]) and after not in seen:
                    seen.add(after)
                    heappush(heap, (cost + choices[k][n - 1][0] - choices[k][n][0], after))
        return out

    def decode(self, ids) -> str:
        """The text that ids stand for; ids of control pieces add nothing."""
        table = self.bytes_of
        return b"".join([table[i] for i in np.asarray(ids, dtype=int).tolist()])[1:].decode("utf-8", "surrogatepass")


def _offsets(lists: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    """One list of ids a row."""
    return pa.ListArray.from_arrays(_offsets(ids), pa.array(np.concatenate([np.zeros(0, dtype="<i4"), *ids]), pa.int32()))


def encode_documents(documents: DataFrame, model_file: str, n_best: int = 2) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces``, ``scores``, ``restored`` and ``other_ids`` to each document.

    ``piece_ids`` is the best segmentation and ``other_ids`` has the next best
    ones, ``n_best`` in all (fewer if the text allows fewer). ``scores`` has the
    scores of all of them, best first, and ``restored`` says whether decoding
    each gave back the text. Null and empty texts have no pieces.
    Columns of these names are replaced. ``model_file`` must be readable on
    every executor.
    """
    added = {"piece_ids": pa.list_(pa.int32()), "n_pieces": pa.int64(), "scores": pa.list_(pa.float64()), "restored": pa.bool_(),
             "other_ids": pa.list_(pa.list_(pa.int32()))}
    kept = documents.drop(*added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file, n_best)  # goes with the task: Python workers live on and run other work next
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [text or "" for text in part.column("text").to_pylist()]
                found = pieces.encode(texts)
                best, others = [x[0][1] for x in found], [[ids for _, ids in x[1:]] for x in found]
                scores = [[score for score, _ in x] for x in found]
                restored = [all(pieces.decode(ids) == text for _, ids in x) for x, text in zip(found, texts)]
                columns = [_lists(best), *[pa.array(x, added[c]) for c, x in (
                    ("n_pieces", [len(x) for x in best]), ("scores", scores), ("restored", restored))],
                    pa.ListArray.from_arrays(_offsets(others), _lists([ids for x in others for ids in x]))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    schema = StructType(kept.schema.fields + StructType.fromDDL(
        "piece_ids array<int>, n_pieces long, scores array<double>, restored boolean, other_ids array<array<int>>").fields)
    return kept.mapInArrow(encode, schema)
