"""Quality rules: decision lists learned by sequential covering.

Texts are described by a few counts. From labelled documents an ordered list
of rules is learned, each a conjunction of thresholds that bad documents meet
and good ones do not, and the list becomes one Spark ``CASE`` expression.

Defined cases: a null, empty or blank text has no words and all its counts are
0; repeated rows are judged alike; without usable labels no rule is learned
and the expression rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind, staged, words

FEATURES = ("n_words", "mean_word", "symbol_share", "duplicate_line_share",
            "repeat_share", "distinct_share")


def repeated_words(ws: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the list."""
    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(order, lambda s: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda w, k: F.get(s, k - 1)["h"].eqNullSafe(w["h"])
                     | F.get(s, k + 1)["h"].eqNullSafe(w["h"])),
            lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))))

    windows = F.when(F.size(ws) >= 3, F.transform(
        F.sequence(F.lit(1), F.size(ws) - 2),
        lambda i: F.xxhash64(F.get(ws, i - 1), F.get(ws, i), F.get(ws, i + 1))))
    return bind(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_counts(text: Column) -> Column:
    """A struct of the counts that describe a text; all of them are whole numbers."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "")

    def count(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda ls: F.struct(
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"))).alias("lines"),
            repeated_words(ws).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(ws)).cast("long").alias("n_distinct_words"))

    return bind(words(text), count)


def features(counts: Column) -> dict[str, Column]:
    """The values that rules put thresholds on, from a ``text_counts`` struct."""
    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    n = counts["n_words"]
    return {
        "n_words": n.cast("double"),
        "mean_word": share(counts["word_chars"], n),
        "symbol_share": share(counts["n_symbols"], counts["word_chars"]),
        "duplicate_line_share": share(counts["lines"]["n_dup_lines"], counts["lines"]["n_lines"]),
        "repeat_share": share(counts["n_repeat_words"], n),
        "distinct_share": share(counts["n_distinct_words"], n),
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, of: dict[str, Column]) -> Column:
        value = of[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction that marks bad documents, with its counts on held-back labels."""

    conditions: tuple[Condition, ...]
    bad: int = field(compare=False, default=0)
    good: int = field(compare=False, default=0)

    def holds(self, of: dict[str, Column]) -> Column:
        found = F.lit(True)
        for condition in self.conditions:
            found = found & condition.holds(of)
        return found


def rule_number(rules: list[Rule], of: dict[str, Column]) -> Column:
    """The position, from 1, of the first rule that holds; null if none does."""
    chosen = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        chosen = F.when(rules[i - 1].holds(of), F.lit(i)).otherwise(chosen)
    return chosen


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3,
                cuts: int = 32, min_bad: int = 5, min_precision: float = 0.97) -> list[Rule]:
    """An ordered decision list for ``bad`` (boolean) over the ``FEATURES`` columns.

    Rules grow on two thirds of the rows: the condition with the best
    information gain is added until only bad rows are covered. Each is then
    pruned on the other third to the prefix that separates best, and kept if
    its precision there is ``min_precision`` or more. Rows that a rule covers
    are set aside before the next one grows. Only counts by feature and
    threshold reach the Spark driver.
    """
    points = labelled.agg(*[F.percentile_approx(f, [i / cuts for i in range(1, cuts)], 10_000).alias(f)
                            for f in FEATURES]).first()
    cut = {f: sorted(set(points[f] or [])) for f in FEATURES}

    def bin_of(feature: str) -> Column:
        bounds = F.array(*[F.lit(c) for c in cut[feature]]).cast("array<double>")
        return F.size(F.filter(bounds, lambda c: F.col(feature) > c))

    binned = staged(labelled.where("bad is not null").select(
        "bad", (F.pmod(F.xxhash64(*FEATURES), F.lit(3)) > 0).alias("grows"), *FEATURES,
        F.array(*[bin_of(f) for f in FEATURES]).alias("bins")), "labelled")
    own = {f: F.col(f) for f in FEATURES}

    def best_condition(rows: DataFrame) -> Condition | None:
        counts = {(r["pos"], r["bin"], r["bad"]): r["n"] for r in rows.select(
            "bad", F.posexplode("bins").alias("pos", "bin")).groupBy("pos", "bin", "bad").agg(
                F.count("*").alias("n")).collect()}
        best, gain = None, 0.0
        for pos, name in enumerate(FEATURES):
            tally = [(counts.get((pos, b, True), 0), counts.get((pos, b, False), 0))
                     for b in range(len(cut[name]) + 1)]
            bad, good = sum(t[0] for t in tally), sum(t[1] for t in tally)
            if not bad or not good:
                return None
            low_bad = low_good = 0
            for threshold, (p, n) in zip(cut[name], tally):
                low_bad, low_good = low_bad + p, low_good + n
                for above, p1, n1 in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if p1 >= min_bad:
                        value = p1 * (log2(p1 / (p1 + n1)) - log2(bad / (bad + good)))
                        if value > gain:
                            best, gain = Condition(name, above, threshold), value
        return best

    rules: list[Rule] = []
    left = binned
    while len(rules) < max_rules:
        grown: list[Condition] = []
        covered = left.where("grows")
        while len(grown) < max_conditions and (new := best_condition(covered)):
            grown.append(new)
            covered = covered.where(new.holds(own))
        if not grown:
            break
        prefixes = [Rule(tuple(grown[:k])) for k in range(1, len(grown) + 1)]
        seen = left.where("not grows").agg(*[
            F.count_if(r.holds(own) & (F.col("bad") == bad)) for r in prefixes for bad in (True, False)]).first()
        pruned = max((Rule(r.conditions, seen[2 * k], seen[2 * k + 1]) for k, r in enumerate(prefixes)),
                     key=lambda r: ((r.bad - r.good) / max(1, r.bad + r.good), r.bad))
        if pruned.bad < min_bad or pruned.bad < min_precision * (pruned.bad + pruned.good):
            break
        rules.append(pruned)
        left = left.where(~pruned.holds(own))
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Rules from the documents (``doc_id, text``) that ``labels`` (``doc_id, quality``) cover.

    At most ``max_labelled`` labels are used, chosen by a hash of their id, so
    they can be broadcast; quality 0 is bad.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "bad").limit(max_labelled))
    described = docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(
            "bad", text_counts(F.col("text")).alias("counts"))
    return learn_rules(described.select("bad", *[
        c.alias(f) for f, c in features(F.col("counts")).items()]))
