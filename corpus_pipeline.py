"""From raw documents to token ids: the stages that make a training corpus of a table of documents.

``run`` applies ``STAGES`` in order to the ``documents`` table of a folder.
Each stage is written to the session's shared folder and read back before the
next one, so a lost executor costs one stage at most.  A stage is a function
of the session, the documents that its predecessor kept, and the folder with
the other tables; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlake.llm import byte_bpe, decontamination, personal_data, similar_texts, toxicity
from bidlake.llm.texts import read_table
from bidlake.operators.joins import lookup_join
from bidlake.session import materialize, path_join, run_dir


def with_plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``doc_id`` and ``text`` named by its place, so that none clashes with a stage's own columns."""
    return docs.toDF(*(name if name in ("doc_id", "text") else f"given_{place}" for place, name in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score under 0.5; a fifth of the labels is never learned from."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic").where(~toxicity.held_out())
    all_docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    given = with_plain_names(docs)
    scored = toxicity.score(given, toxicity.train(all_docs, labels), result="toxicity_score")
    return scored.where(F.col("toxicity_score") < 0.5).select(*given.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts, one document: the one with the smallest id.

    An id may be missing or stand for several texts, so documents are told
    apart by id and text; a missing id comes last.  Of documents that have
    both in common one stays.  Texts without words are similar to none, and
    all of them stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.sha2("text", 256)).alias("content"))
    given = with_plain_names(docs)
    keyed = given.withColumn("copy_key", key)
    groups = similar_texts.similar_groups(keyed.select("copy_key", "text"), doc_id="copy_key").where("n_shingles > 0")
    found = groups.groupBy("copy_key").agg(F.count(F.lit(1)).alias("n_rows"), F.first("component_id").alias("kept_key"))
    found = found.select("copy_key", (F.col("copy_key") != F.col("kept_key")).alias("is_copy"), "n_rows").where("is_copy or n_rows > 1")
    found = materialize(found, path_join(run_dir(spark, "corpus"), "copies"))
    repeated = found.where("not is_copy").select("copy_key")
    kept = lookup_join(keyed, found.select("copy_key"), "copy_key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(lookup_join(keyed, repeated, "copy_key", "left_semi").dropDuplicates(["copy_key"]))
    return kept.select(*given.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without a passage of a benchmark item.

    An item too short for a whole window, such as the answer "yes", stands in
    many clean documents.  It only counts where such items make up most of the
    document's words.
    """
    items = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    n_words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    is_long = (n_words >= decontamination.WINDOW).cast("long")
    given = with_plain_names(docs)
    found = decontamination.contamination(given, items.where("item_id is not null").select(is_long.alias("item_id"), "text"))
    leaked = F.array_contains("items", F.lit(1).cast("long")) | (2 * F.size("hits") > F.col("n_words"))
    return found.where(~leaked).select(*given.columns).toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data and secrets replaced by their kind; ``n_chars`` follows the new text."""
    made = personal_data.masked(docs)
    return made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else made


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids (``ids``) in place of their text, with the number of tokens."""
    made = byte_bpe.encode(docs, byte_bpe.default_ranks(), drop_text=True)
    return made.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made of the ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), path_join(folder, f"stage-{number}"))
    return docs
