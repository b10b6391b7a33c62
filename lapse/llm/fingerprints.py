"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such sketches estimate the resemblance and containment of two texts and the
number of different shingles, and the sketch of two parts together comes from
the sketches of the parts. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.llm.spread import parts
from lapse.sources.tables import read_table

#: Hashes of a sketch, and words of a shingle.
SIZE, WORDS = 128, 3


def with_sketch(docs: DataFrame, text: str, name: str, size: int = SIZE, words: int = WORDS) -> DataFrame:
    """Add the sketch of column ``text`` as array ``name``, smallest hash first.

    Words are what stands between ASCII white space. A text with fewer words
    than a shingle is one shingle; a null or blank text has an empty sketch.
    """
    hashes = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), lambda w: F.xxhash64(w))
    runs = F.transform("_hashes", lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, words))))
    whole = F.greatest(F.size("_hashes") - (words - 1), F.least(F.size("_hashes"), F.lit(1)))
    return docs.withColumn("_hashes", hashes).withColumn(name, F.slice(F.sort_array(F.array_distinct(F.slice(runs, F.lit(1), whole))), 1, size)).drop("_hashes")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of both texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all; 1 for two empty sketches."""
    both = merged(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact when the sketch isn't full."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, size), F.lit(1.0)))


def as_text(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def beside_next(docs: DataFrame, id_col: str) -> DataFrame:
    """Deal rows into runs of neighbouring ids: ``run``, ``at``, and ``guest``.

    The row that follows a run, in descending order of ids, is in it too as a
    guest, so each row meets the next one without a sort over all rows. The row
    with the largest id follows the last one. A null id comes last.
    """
    at = F.coalesce(F.col(id_col), F.lit(-(2**63)))
    runs = 4 * parts(docs.sparkSession)
    cuts = docs.agg(F.percentile_approx(at, [k / runs for k in range(1, runs)], 100 * runs).alias("cuts"), F.max(at).alias("top")).first()
    ends = sorted({*(cuts["cuts"] or []), *([cuts["top"]] if cuts["top"] is not None else [])})  # one for each run
    steps = [2**k for k in reversed(range(max(1, len(ends).bit_length())))]
    run = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(F.get(F.lit(ends or [0]), low + step - 1) < F.col("at"), low + step).otherwise(low))
    own = F.struct(F.col("run"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("run") + 1) % max(1, len(ends))).alias("run"), F.lit(True).alias("guest"))
    is_end = F.get(F.lit(ends or [0]), F.col("run")) == F.col("at")
    dealt = docs.withColumn("at", at).withColumn("run", run).withColumn("in", F.explode(F.when(is_end, F.array(own, guest)).otherwise(F.array(own))))
    return dealt.drop("run").select("*", "in.run", "in.guest").drop("in").repartition(parts(docs.sparkSession), "run")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike an edited version and the next document are.

    The edited version has its last third replaced by the start of the next
    document. A null text is an empty one.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = with_sketch(beside_next(docs, "doc_id"), "text", "sketch")
    order = Window.partitionBy("run").orderBy("guest", F.desc("at"))
    paired = sketched.withColumns({"next_text": F.lead("text").over(order), "next_sketch": F.lead("sketch").over(order)}).where(~F.col("guest"))
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    a, b = F.col("sketch"), F.col("edited_sketch")
    return with_sketch(edited, "edited", "edited_sketch").select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(a).alias("fingerprint"), as_text(b).alias("edited_fingerprint"),
        resemblance(a, b).alias("near_edited"), resemblance(a, F.col("next_sketch")).alias("near_next"), distinct_shingles(a).alias("shingles"),
    )
