"""Text analysis constants and small per-term helpers.

The analysis of every text field runs, in order: tokenize, lower-case, drop
English stop words, Porter stem, strip a possessive ``'s``, drop Russian stop
words, Snowball Russian stem. The token rule approximates Unicode word
breaking: a maximal run of letters, digits and underscore, continued across a
single apostrophe or period standing between two such runs.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .porter import porter_stem
from .snowball_russian import russian_stem

# Possessive repeats are matched in a loop, so a run of any length fits the stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['’.][\p{L}\p{N}_]++)*+"

# A possessive: apostrophe (U+0027, U+2019 or U+FF07) and "s" at the end.
POSSESSIVE_PATTERN = "['’＇]s$"

# The English stop words of the analysis (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# The Snowball Russian stop-word list (151 words).
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по "
    "только ее мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если "
    "уже или ни быть был него до вас нибудь опять уж вам ведь там потом себя ничего ей "
    "может они тут где есть надо ней для мы тебя их чем была сам чтоб без будто чего раз "
    "тоже себе под будет ж тогда кто этот того потому этого какой совсем ним здесь этом "
    "один почти мой тем чтобы нее сейчас были куда зачем всех никогда можно при наконец "
    "два об другой хоть после над больше тот через эти нас про всего них какая много "
    "разве три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя такой "
    "им более всегда конечно всю между"
).split()

_ENGLISH_STOPS, _RUSSIAN_STOPS = frozenset(ENGLISH_STOP_WORDS), frozenset(RUSSIAN_STOP_WORDS)
_POSSESSIVE = re.compile(r"['’＇]s\Z")

ROWS_AT_ONCE = 500  # token arrays whose distinct tokens are Python strings at one time

CYRILLIC = r"\p{IsCyrillic}"


@F.pandas_udf(T.StringType())
def english_stem(tokens: pd.Series) -> pd.Series:
    """Porter stems of a batch of lower-case tokens (memoised per worker)."""
    return tokens.map(porter_stem, na_action="ignore")


@lru_cache(maxsize=1 << 18)
def _russian_if_cyrillic(token: str) -> str:
    if any("Ѐ" <= ch <= "ӿ" for ch in token):
        return russian_stem(token)
    return token


@F.pandas_udf(T.StringType())
def russian_stem_udf(tokens: pd.Series) -> pd.Series:
    """Snowball Russian stems of a batch of tokens; non-Cyrillic tokens pass."""
    return tokens.map(_russian_if_cyrillic, na_action="ignore")


@lru_cache(maxsize=1 << 18)
def analysed(token: str) -> str | None:
    """The term of a lower-case token, or None for a stop word."""
    if token in _ENGLISH_STOPS:
        return None
    # The stemmers' own memos are left out: they would hold every token twice more.
    term = _POSSESSIVE.sub("", porter_stem.__wrapped__(token))
    return None if term in _RUSSIAN_STOPS else _russian_if_cyrillic.__wrapped__(term)


def analysed_lists(token_lists: pa.Array) -> pa.Array:
    """The terms of a batch of token arrays.

    Only distinct tokens become Python strings; the rest stays in Arrow, where
    a batch of long documents takes little more memory than its text.
    """
    tokens = token_lists.flatten().dictionary_encode()
    terms = pa.array([t and analysed(t) for t in tokens.dictionary.to_pylist()], pa.string()).take(tokens.indices)
    kept = np.concatenate([[0], np.cumsum(terms.is_valid().to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(token_lists), 0).to_numpy())])
    return pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), terms.drop_null(), mask=token_lists.is_null())


@F.arrow_udf(T.ArrayType(T.StringType()))
def analysed_arrays(token_lists: pa.Array) -> pa.Array:
    """The terms of a batch of token arrays, some rows at a time."""
    parts = [analysed_lists(token_lists.slice(at, ROWS_AT_ONCE)) for at in range(0, len(token_lists), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts or [analysed_lists(token_lists)])


def edit_budget(length: int) -> int:
    """Edits a query term of ``length`` code points may absorb: 0, 1 or 2."""
    if length <= 2:
        return 0
    if length <= 5:
        return 1
    return 2


def osa_distance(a: str, b: str, limit: int | None = None) -> int:
    """Optimal string alignment distance: insert, delete, substitute, or swap
    two adjacent characters, no character edited twice. Code points count."""
    la, lb = len(a), len(b)
    if limit is not None and abs(la - lb) > limit:
        return limit + 1
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        ai = a[i - 1]
        for j in range(1, lb + 1):
            cost = 0 if ai == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and ai == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        prev2, prev = prev, cur
    return prev[lb]


@F.pandas_udf(T.IntegerType())
def osa_distance_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Optimal string alignment distances of candidate term pairs."""
    return pd.Series([osa_distance(x, y) for x, y in zip(a, b)], dtype="int32")
