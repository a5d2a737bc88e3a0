"""Fuzzy line deduplication by MinHash.

Lines are compared as sets of character shingles. Bands of minimum hashes
gather lines that are probably alike, their exact Jaccard similarity decides,
and union-find joins similar lines into components, of which the first line in
order of ``doc_id`` and line number stays. Lines go by a 64-bit hash.

Defined cases: blank lines always stay; a null text has no lines; rows with
equal id and text count once and share their decisions; a line shorter than a
shingle is one shingle, so only its copies are alike; characters outside the
basic plane count as two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind, components, dropped, staged

SHINGLE = 5  # so that one other character leaves lines of 49 characters or more alike
# Long lines of one language share many shingles, so a band needs five equal hashes to tell them apart. Of two
# lines with a similarity of 0.8, 99.4 % share one of thirteen such bands, of more similar ones nearly all.
BANDS = 13
ROWS = 5
CROWD = 1000  # lines of a band that are all compared with each other


def shingles(line: Column, size: int = SHINGLE) -> Column:
    """The distinct hashes of all runs of ``size`` characters."""
    def hashes(code: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(code) + 1 - 2 * size, F.lit(1)), F.lit(2))
        return F.transform(starts, lambda i: F.xxhash64(F.substring(code, i, F.lit(2 * size))))

    # Repeats are removed outside of ``bind``, by generated code.
    return F.array_distinct(bind(F.encode(line, "UTF-16BE"), hashes))


def with_band_keys(lines: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``lines`` with ``keys``, one for each band of the MinHash signature of ``line``, and ``sketch``.

    A band's key stands for the ``rows`` hashes that follow the band's fixed
    point on the ring of all hashes. The hash after a point is the minimum of
    the set under the permutation that starts there, so two lines share a key
    with a chance of about their similarity to the power of ``rows``. The
    sketch is for ``may_be_similar``: 64 bits for each quarter of the ring,
    each telling whether an odd number of hashes falls on it.
    """
    points = [(2 * i + 1) * (1 << 63) // bands - (1 << 63) for i in range(bands)]
    # Of what lies before a point, all but the earlier points are hashes of the line.
    before = [F.array_position("_marked", p).cast("int") - 1 - i for i, p in enumerate(points)]
    quarters = [before[bands * i // 4] for i in (1, 2, 3)]

    def bits(i: Column) -> Column:
        low = F.get("_quarters", i)
        part = F.slice("_ring", low + 1, F.get("_quarters", i + 1) - low)
        return F.aggregate(part, F.lit(0).cast("long"), lambda state, h: state.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))))

    # Each step is a column of its own, so that it is computed once and read by generated code.
    return (lines.withColumn("_ring", F.sort_array(shingles(F.col("line"))))
            .withColumn("_marked", F.sort_array(F.concat("_ring", F.array(*[F.lit(p) for p in points]))))
            .withColumn("_quarters", F.array(F.lit(0), *quarters, F.size("_ring")))
            .withColumn("sketch", F.struct(F.size("_ring").alias("size"), F.transform(
                F.sequence(F.lit(0), F.lit(3)), bits).alias("bits")))
            .withColumn("_ring", F.concat("_ring", F.slice("_ring", 1, rows)))
            .withColumn("keys", F.array(*[F.xxhash64(F.lit(i), F.slice("_ring", at + 1, rows)) for i, at in enumerate(before)]))
            .drop("_ring", "_marked", "_quarters"))


def may_be_similar(x: str, y: str, similarity: float) -> Column:
    """False only for sketches ``x, y`` whose sets can't reach the ``similarity``.

    Each bit that differs needs a hash that only one of the sets has.
    """
    apart = sum((F.bit_count(F.get(f"{x}.bits", F.lit(i)).bitwiseXOR(F.get(f"{y}.bits", F.lit(i)))) for i in range(4)),
                F.lit(0))
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (F.least(*sizes) + 1e-6 >= similarity * F.greatest(*sizes)) & (
        apart <= (1 - similarity) / (1 + similarity) * (sizes[0] + sizes[1]) + 1e-6)


def similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a, b``) of ``lines`` (``id, line``) whose shingles reach the Jaccard ``similarity``."""
    both = pairs.join(lines.select(F.col("id").alias("a"), F.col("line").alias("x")), "a").join(
        lines.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
    sets = both.select("a", "b", shingles(F.col("x")).alias("x"), shingles(F.col("y")).alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return sets.withColumn("shared", shared).where(
        F.col("shared") >= similarity * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b")


def sharing(members: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines that share a key of ``members`` (``key, at, id, copies``), one row each.

    ``shared`` lists the keys that another line has too: ``key, at``, the number ``n``
    of lines and the most copied of them as ``hub``. ``sketch`` comes from ``lines``.
    Keys of one line alone, which most are, move with nothing but their count.
    """
    often = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = staged(members.join(often, "key"), "members")
    most_copied = F.shiftleft("copies", 20) + F.pmod("id", F.lit(1 << 20))
    hubs = met.groupBy("key").agg(F.max_by("id", most_copied).alias("hub"))
    found = staged(met.join(hubs, "key").groupBy("id", "copies").agg(
        F.collect_list(F.struct("key", "at", "n", "hub")).alias("shared")).join(lines.select("id", "sketch"), "id"), "sharing")
    dropped(met)
    return found


def pairs_with_hubs(found: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of a line and a hub of its keys that may be similar."""
    pairs = found.select("id", "sketch", F.explode(F.array_distinct("shared.hub")).alias("hub")).where("id <> hub")
    hubs = found.select(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch"))
    return pairs.join(hubs, "hub").where(may_be_similar("sketch", "hub_sketch", similarity)).select(
        F.col("id").alias("a"), F.col("hub").alias("b"))


def with_parts(found: DataFrame, links: DataFrame) -> DataFrame:
    """``key, at, n, id, copies, part, sketch`` of the lines but hubs whose key is in several components, the ``part``s."""
    parts = found.join(components(links), F.col("id") == F.col("node"), "left").select(
        "id", "copies", F.coalesce("component", "id").alias("part"), F.explode("shared").alias("by")).where(
        "id <> by.hub and by.n > 2").select("by.key", "by.at", "by.n", "id", "copies", "part")
    apart = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return parts.join(apart.select("key"), "key", "left_semi").join(found.select("id", "sketch"), "id")


def pairs_apart(parts: DataFrame, similarity: float, condition: str = "true") -> DataFrame:
    """All pairs ``a, b`` of ``parts`` that share a key, lie in different components and may be similar."""
    return parts.alias("x").join(parts.alias("y"), F.expr(
        f"x.key = y.key and x.part < y.part and {condition}") & may_be_similar("x.sketch", "y.sketch", similarity)).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def rare_shingles(lines: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of ``lines`` (``id, line``) as ``id, key, at``; any two similar lines share one.

    The ``size`` shingles of a line stand in order of how many lines have them,
    ``at`` counts from 0. A similar line has at least ``similarity * size`` of
    them, so the first that both have comes before the last so many.
    """
    sets = lines.select("id", shingles(F.col("line")).alias("set"))
    each = sets.select("id", F.size("set").alias("size"), F.explode("set").alias("key"))
    # A shingle of one line alone comes before all others and is shared with none.
    shared = each.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1")
    ordered = each.join(shared, "key").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("lines", "key"))).alias("keys"))
    return ordered.select("id", "size", F.size("keys").alias("n_shared"), F.posexplode("keys.key").alias("at", "key")).select(
        "id", "key", (F.col("size") - F.col("n_shared") + F.col("at")).alias("at"), "size").where(
        F.col("at") <= (1 - similarity) * F.col("size") + 1e-6).drop("size")


def line_components(lines: DataFrame, texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``node, component`` of the lines (``id, copies, keys, sketch``) that have a similar one.

    ``texts`` has ``id, line`` of each of them, with or without repeats.

    In each band the line with most copies is compared with all others, which
    joins the variants of one line without pairing them with each other. All
    lines of a band that are still in different components are compared next.
    Those of bands over ``CROWD`` lines are first split by their rare shingles,
    of which similar lines always share one, and joined by hubs once more.
    """
    found = sharing(lines.select("id", "copies", F.lit(0).alias("at"), F.explode("keys").alias("key")), lines)
    texts = staged(texts.dropDuplicates(["id"]).join(found.select("id"), "id", "left_semi"), "candidates")
    links = staged(similar(pairs_with_hubs(found, similarity), texts, similarity), "similar")

    parts = staged(with_parts(found, links), "parts")
    dropped(found)
    links = links.unionByName(staged(similar(
        pairs_apart(parts.where(F.col("n") <= CROWD), similarity), texts, similarity), "similar"))
    crowd = parts.where(F.col("n") > CROWD).select("id", "copies").distinct()
    split = sharing(rare_shingles(texts.join(crowd, "id", "left_semi"), similarity).join(crowd, "id"), lines)
    links = links.unionByName(staged(similar(pairs_with_hubs(split, similarity), texts, similarity), "similar"))
    # What follows the first shared shingle must suffice for the similarity.
    enough = ("least(x.sketch.size - x.at, y.sketch.size - y.at) + 1e-6 >= "
              f"{similarity / (1 + similarity)!r}D * (x.sketch.size + y.sketch.size)")
    rest = pairs_apart(staged(with_parts(split, links), "parts"), similarity, enough)
    return components(links.unionByName(similar(rest, texts, similarity)))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every line of ``docs`` (``doc_id, text``) that another one stands for.

    Returns ``doc`` (id and text hash), ``line_no`` from 0, and ``kept``, the
    ``doc_id`` and ``line_no`` of the line that stays.
    """
    # The text is hashed and split before its lines become rows, so that none of them carries the whole text.
    each = docs.where("text is not null").select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), F.split("text", "\n").alias("lines")).select(
        "doc", F.posexplode("lines").alias("line_no", "line")).where(r"line rlike '[^ \\x09-\\x0D]'")
    each = each.withColumn("id", F.xxhash64("line"))
    place = F.struct("doc.doc_id", "line_no", "doc.text_hash")
    # The texts stay behind here; only those of lines that share a band are needed again.
    lines = staged(with_band_keys(each).groupBy("id").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.first("keys").alias("keys"),
        F.first("sketch").alias("sketch")), "lines")
    alike = line_components(lines, each.select("id", "line"), similarity)
    parts = lines.select("id", "first", "copies").join(alike, F.col("id") == F.col("node"), "left")
    kept = parts.where("component is not null").groupBy("component").agg(F.min("first").alias("kept"))
    stands = parts.where("copies > 1 or component is not null").join(kept, "component", "left").select(
        "id", F.coalesce("kept", "first").alias("kept"))
    return each.select("doc", "line_no", "id").join(stands, "id").where(place != F.col("kept")).select(
        "doc", "line_no", F.struct("kept.doc_id", "kept.line_no").alias("kept")).distinct()


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the text of each row cut to the lines that stay, and ``removed``.

    ``removed`` lists each line taken out as ``line_no`` and the ``doc_id`` and line number ``kept`` for it.
    A column ``removed`` of ``docs`` gives way to it.
    """
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc").alias("gone_from")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "kept"))).alias("removed"))
    none = F.array().cast(gone.schema["removed"].dataType)
    rest = bind(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.line_no")), lambda i: F.get(lines, i)), "\n"))
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("place"))
    cut = rows.join(gone, F.col("place") == F.col("gone_from"), "left").select(
        "row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(rest).alias("cut"),
        F.coalesce("removed", none).alias("removed"))
    return cut.select(*[F.col("cut" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c != "removed"], "removed")
