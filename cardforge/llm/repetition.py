"""Quality rules: counts of words, symbols and repeats, and repeated passages from a suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardforge.llm.texts import add_columns, split_words, strings

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# A repeated passage has at least this many words.
LEAST_REPEAT = 5

# Limits on the part of a text that repeated passages cover, and on the longest of them.
MOST_COVERED = 0.3
LONGEST_REPEAT = 200

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
BLANK = " \t\r\x0b\x0c"

FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("covered_words", T.LongType()),
    T.StructField("longest_repeat", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
]


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeat_lengths(ids: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage from there that occurs again in its document.

    The suffix array of all documents comes from ranks of doubled length; only suffixes that still
    share their rank go on.  Neighbours in it have the longest common prefixes, which the ranks of
    each length give by descending through the lengths.
    """
    n = len(ids)
    if not n:
        return np.zeros(0, np.int64)
    # One place after each document and after the end, with a rank that no other place has.
    rank = _dense(doc * (int(ids.max()) + 1) + ids) + 1
    last = np.append(np.flatnonzero(np.diff(doc)), n - 1)
    end = np.repeat(last + 1, np.diff(np.append(-1, last)))
    levels, length = [rank], 1
    place = np.arange(n)
    open_ = place[np.bincount(rank)[rank] > 1]
    while len(open_):
        # Ranks stay comparable: a suffix alone with its rank keeps it, the others split theirs.
        after = np.where(open_ + length < end[open_], rank[np.minimum(open_ + length, n - 1)], 0)
        order = np.lexsort((after, rank[open_]))
        a, r = after[order], rank[open_][order]
        new_group = np.append(True, r[1:] != r[:-1])
        new_part = new_group | np.append(True, a[1:] != a[:-1])
        at = np.arange(len(order))
        begin_part = np.maximum.accumulate(np.where(new_part, at, 0))
        begin_group = np.maximum.accumulate(np.where(new_group, at, 0))
        if length == 1:
            # From here on a rank is the number of suffixes before its own, so parts fit between groups.
            sizes = np.bincount(rank)
            rank = (np.cumsum(sizes) - sizes)[rank] + 1
            levels[0] = rank
            r = rank[open_][order]
        finer = rank.copy()
        finer[open_[order]] = r + begin_part - begin_group
        length *= 2
        rank = finer
        levels.append(rank)
        sizes = np.bincount(rank)
        open_ = open_[sizes[rank[open_]] > 1]
    suffixes = np.argsort(rank, kind="stable")
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        fits = (left < end[suffixes[:-1]]) & (right < end[suffixes[1:]])
        same = fits & (ranks[np.minimum(left, n - 1)] == ranks[np.minimum(right, n - 1)])
        same &= (left + (1 << level) <= end[suffixes[:-1]]) & (right + (1 << level) <= end[suffixes[1:]])
        common += same << level
        left += same << level
        right += same << level
    best = np.zeros(n, np.int64)
    best[suffixes[:-1]] = common
    best[suffixes[1:]] = np.maximum(best[suffixes[1:]], common)
    return best


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Whether each position lies in a span of its length that begins there or before; short spans do not count."""
    reach = np.where(lengths >= least, np.arange(len(lengths)) + lengths, 0)
    return np.maximum.accumulate(reach) > np.arange(len(lengths)) if len(reach) else reach.astype(bool)


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append word, symbol and repeat counts and ``kept``, the verdict of the rules.

    A text fails the base rules with under ``LEAST_WORDS`` words, or with more than half of its words
    in repeated three-word windows; a null text has no words and fails.  Otherwise it is kept
    unless repeated passages cover too much of it or one of them is too long.  Every row is judged
    on its own text; columns with the same names are replaced.
    """

    def compute(part):
        words = split_words(part.column("text"))
        ids, _ = words.ids()
        rows = len(words.bounds) - 1
        n_words = np.diff(words.bounds)
        doc = np.repeat(np.arange(rows), n_words)

        def per_doc(values):
            return np.bincount(doc, weights=values, minlength=rows).astype(np.int64)

        data = words.data
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        best = repeat_lengths(ids, doc)
        inside = covered(best, LEAST_REPEAT)
        in_windows = covered(np.where(best >= 3, 3, 0), 3)
        lines = []
        for text in strings(part.column("text")):
            full = [line for line in text.split("\n") if line.strip(BLANK)] if "\n" in text else ()
            lines.append(len(full) - len(set(full)))
        n_repeat, n_covered = per_doc(in_windows), per_doc(inside)
        longest = np.zeros(rows, np.int64)
        np.maximum.at(longest, doc, best)
        failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * n_words)
        good = (n_covered <= MOST_COVERED * n_words) & (longest <= LONGEST_REPEAT)
        return [
            n_words,
            per_doc(begins[words.ends] - begins[words.starts]),
            per_doc(symbols[words.ends] - symbols[words.starts]),
            pa.array(lines, pa.int64()),
            n_repeat,
            n_covered,
            longest,
            failed,
            ~failed & good,
        ]

    return add_columns(docs, compute, FIELDS, keep)
