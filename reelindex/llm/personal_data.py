"""Personal data by bootstrapped contextual extraction.

Fixed expressions find e-mail addresses, IP addresses, payment cards and phone
numbers. These, and values that follow cue words such as ``password``, seed a
graph of lexical patterns (the form of a value, the form with the word before
it, a label before it alone) and the values that show them. Scores pass between patterns and values for
a few turns, and patterns with high confidence mark further values, which no
fixed expression describes.

Defined cases: a null or empty text has no spans; repeated rows have the same
spans each; positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind, staged

# The expressions can't backtrack over long runs: a match starts where a run starts, and repeats are possessive.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")
# What a cue word announces, as in "password: x" or "token = x".
LABEL = rf"""(?i:{'|'.join(CUES)})["']?\s{{0,2}}[:=]\s{{0,2}}"""
# After a label any group of digits or word, elsewhere a group of digits or a word of six characters or more with a
# digit. The first look back passes over all places but starts of words cheaply.
CANDIDATE = (rf"(?<=[:=\s])(?<={LABEL})(?:[0-9]++(?:[ -][0-9]++)++|(?![:=])\S*\w\S*+)"
             r"|(?<!\S)(?:[0-9]{2,}+(?:[ -][0-9]{2,}+)++|(?=\S*[0-9])\S{6,}+)")
BLOCK = 200
KINDS = ("email", "ip", "card", "phone", "identifier")
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def spans(text: Column, pattern: str, hint: str) -> Column:
    """``start, end, value, before`` of every match; texts without a match for ``hint`` are passed over.

    ``before`` is what precedes the match, in lower case, up to 30 characters and no further
    back than the match before it. The lengths of the matches and of the pieces between them give the positions, within
    blocks of matches first, so that the time for a text grows with its length alone.
    """
    none = F.array().cast(SPANS)

    def within(block: Column) -> Column:
        """``end`` of the block and its spans ``out``, counted from its start."""
        def step(state: Column, x: Column) -> Column:
            begin = state["end"] + F.length(x["piece"])
            end = begin + F.length(x["value"])
            return F.struct(end.alias("end"), F.concat(state["out"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), x["value"].alias("value"), F.lower(F.substring(
                    F.concat(x["last"], x["piece"]), -30, 30)).alias("before")))).alias("out"))

        return F.aggregate(block, F.struct(F.lit(0).alias("end"), none.alias("out")), step)

    def joined(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda state, b: F.concat(
            state, F.array(F.element_at(state, -1) + b["end"])))
        return bind(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.transform(b["out"], lambda s: F.struct(
            (s["start"] + F.get(at, i)).alias("start"), (s["end"] + F.get(at, i)).alias("end"), s["value"].alias("value"),
            s["before"].alias("before"))))))

    def placed(found: Column) -> Column:
        n = F.size(found)
        both = F.arrays_zip(F.slice(F.split(text, pattern), 1, n).alias("piece"), found.alias("value"),
                            F.slice(F.concat(F.array(F.lit("")), found), 1, n).alias("last"))
        return bind(both, lambda pairs: bind(F.transform(
            F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda i: within(F.slice(pairs, i, BLOCK))), joined))

    return F.when(text.rlike(hint), bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, placed(found)).otherwise(none))).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def worth(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


def fixed_spans(text: Column) -> dict[str, Column]:
    """The spans that the fixed expressions find, by kind."""
    def count_in(value: Column, low: int, high: int) -> Column:
        return F.length(digits(value)).between(low, high)

    return {
        "email": spans(text, EMAIL, "@"),
        "ip": F.filter(spans(text, IP, r"[0-9]\.[0-9]"), lambda s: s["value"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        "card": F.filter(spans(text, CARD, "[0-9][ -]?[0-9]"), lambda s: F.when(
            count_in(s["value"], 13, 19), passes_luhn(digits(s["value"]))).otherwise(False)),
        "phone": F.filter(spans(text, PHONE, r"\+[0-9]"), lambda s: count_in(s["value"], 9, 15)),
    }


def candidates(text: Column) -> Column:
    """The spans of the words and groups of digits that could be identifiers."""
    return spans(text, CANDIDATE, f"[0-9]|{LABEL}")


def discover(found: DataFrame, turns: int = 3, confidence: float = 0.9, support: int = 5) -> DataFrame:
    """``row, start, end`` of the candidates that high-confidence patterns mark.

    ``found`` has ``row, candidates`` and the fixed spans by kind. A pattern's
    score is the mean score of the distinct values that show it; a value scores
    1 if it is a seed, else as its best pattern with ``support`` values or more.
    """
    fixed = F.concat(*[F.col(k) for k in KINDS[:4]])
    cue = "|".join(CUES)
    each = found.select("row", fixed.alias("fixed"), F.explode("candidates").alias("c")).select(
        "row", "c.start", "c.end", "c.value",
        F.exists("fixed", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start"))).alias("known"),
        (F.col("c.before").rlike(rf"(?:{cue})\W{{1,4}}$")
         | F.lower("c.value").rlike(rf"^\W?(?:{cue})[=:]")).alias("cued"),
        F.regexp_extract("c.before", r"(\S{1,20})\s*$", 1).alias("left"))
    core = F.regexp_extract("value", r"""([^=:"']*)["',.;]*$""", 1)
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(core, "[0-9]", "9"), "[A-Z]", "A"), "[a-z]", "a")
    mixed = F.when(form.rlike("^[a9]+$") & form.contains("a"), F.lit("hex or word")).when(
        form.rlike("^[A9]+$") & form.contains("A"), F.lit("capitals")).otherwise(form)
    form = F.concat_ws("/", mixed, F.length(core).cast("string"))
    # A word such as "account:" tells what follows whatever its form.
    label = F.when(F.col("left").rlike("[:=#]$"), F.array(F.xxhash64(F.lit("after"), F.col("left")))).otherwise(
        F.array().cast("array<bigint>"))
    each = staged(each.select("row", "start", "end", "known", F.xxhash64("value").alias("id"),
                              (F.col("known") | F.col("cued")).alias("seed"), F.concat(F.array(
                                  F.xxhash64(form), F.xxhash64(form, F.col("left"))), label).alias("patterns")), "candidates")

    # A value has the patterns of all places where it stands.
    edges = staged(each.select("id", F.explode("patterns").alias("pattern")).distinct(), "edges")
    values = each.groupBy("id").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(turns):
        shown = edges.join(values, "id")
        patterns = shown.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("*").alias("values"))
        raised = shown.join(patterns.where(F.col("values") >= support), "pattern").groupBy("id").agg(
            F.max("confidence").alias("raised"))
        values = staged(values.join(raised, "id", "left").select(
            "id", F.greatest("score", F.coalesce("raised", F.lit(0.0))).alias("score")), "scores")
    return each.where("not known").join(values.where(F.col("score") >= confidence).select("id"), "id").select(
        "row", "start", "end")


def find(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` (with ``text``) and ``_found``, all spans as ``kind, start, end``.

    ``kind`` is the position of the kind in ``KINDS``; spans are in order of kind and start.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = fixed_spans(text)
    read = staged(docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row"), candidates(text).alias("candidates"),
                              *[c.alias(k) for k, c in kinds.items()]), "spans")
    more = discover(read.drop("doc")).groupBy(F.col("row").alias("of")).agg(F.collect_list(F.struct(
        F.lit(4).alias("kind"), "start", "end")).alias("more"))
    def numbered(number: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    fixed = F.concat(*[numbered(i, k) for i, k in enumerate(kinds)])
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return read.join(more, F.col("row") == F.col("of"), "left").select(
        "doc.*", F.array_sort(F.concat(fixed, F.coalesce("more", none))).alias("_found"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Where spans overlap, the text they cover together is replaced once, by the kind that starts first.
    """
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(state: Column, s: Column) -> Column:
        free = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(free, F.concat(state["out"], F.array(
                F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]),
                F.get(names, s["kind"])))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    by_start = F.array_sort(F.transform("_found", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("last"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(by_start, start, step, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return find(docs).withColumn("text", F.when(F.size("_found") > 0, masked).otherwise(F.col("text"))).select(
        *docs.columns)
