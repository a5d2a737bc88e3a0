"""The Snowball Russian stemming algorithm.

Regions: RV follows the first vowel, R2 is the second "vowel then non-vowel"
boundary. Every ending is removed only inside RV; among the endings of one
class the longest match decides, and a class whose longest match fails its
condition removes nothing. ``ё`` is read as ``е``, as current Snowball does.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("аеиоуыэюя")

# Ending classes of the algorithm. Group 1 endings must follow "а" or "я".
PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
             "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны",
          "ть", "ешь", "нно")
VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл",
          "им", "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить",
          "ыть", "ишь", "ую", "ю")
NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
        "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы",
        "ь", "ию", "ью", "ю", "ия", "ья", "я")
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(word: str) -> tuple[int, int]:
    n = len(word)
    rv = n
    for i, ch in enumerate(word):
        if ch in VOWELS:
            rv = i + 1
            break
    r1 = n
    for i in range(1, n):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            r1 = i + 1
            break
    r2 = n
    for i in range(r1 + 1, n):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            r2 = i + 1
            break
    return rv, r2


def _longest(word: str, rv: int, endings) -> str | None:
    best = None
    for e in endings:
        if word.endswith(e) and len(word) - len(e) >= rv and (best is None or len(e) > len(best)):
            best = e
    return best


def _remove(word: str, rv: int, group1, group2=()) -> str | None:
    """Remove the longest ending of the class, or None when the class fails."""
    ending = _longest(word, rv, tuple(group1) + tuple(group2))
    if ending is None:
        return None
    start = len(word) - len(ending)
    if ending in group1 and ending not in group2:
        if start - 1 >= rv and word[start - 1] in "ая":
            return word[:start]
        return None
    return word[:start]


@lru_cache(maxsize=1 << 18)
def russian_stem(word: str) -> str:
    """Snowball Russian stem of a lower-case word."""
    if word is None:
        return word
    word = word.replace("ё", "е")
    rv, r2 = _regions(word)
    # Step 1
    stripped = _remove(word, rv, PERFECTIVE_GERUND_1, PERFECTIVE_GERUND_2)
    if stripped is not None:
        word = stripped
    else:
        stripped = _remove(word, rv, (), REFLEXIVE)
        if stripped is not None:
            word = stripped
        stripped = _remove(word, rv, (), ADJECTIVE)
        if stripped is not None:
            participle = _remove(stripped, rv, PARTICIPLE_1, PARTICIPLE_2)
            word = participle if participle is not None else stripped
        else:
            stripped = _remove(word, rv, VERB_1, VERB_2)
            if stripped is None:
                stripped = _remove(word, rv, (), NOUN)
            if stripped is not None:
                word = stripped
    # Step 2
    if word.endswith("и") and len(word) - 1 >= rv:
        word = word[:-1]
    # Step 3
    ending = _longest(word, rv, DERIVATIONAL)
    if ending is not None and len(word) - len(ending) >= r2:
        word = word[: len(word) - len(ending)]
    # Step 4
    ending = _longest(word, rv, SUPERLATIVE + ("н", "ь"))
    if ending in SUPERLATIVE:
        word = word[: len(word) - len(ending)]
        if word.endswith("нн") and len(word) - 2 >= rv:
            word = word[:-1]
    elif ending == "н":
        if word.endswith("нн") and len(word) - 2 >= rv:
            word = word[:-1]
    elif ending == "ь":
        word = word[:-1]
    return word
