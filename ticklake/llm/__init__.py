"""Operations on text corpora for training data: de-duplication, filtering, scoring and tokenisation.

Nothing else in the library imports this package.
"""
