"""Convert raw documents to packed training sequences in five ``chartspark.llm`` stages.

Each stage takes the previous stage's output and the source table directory. All but the last
return documents with the input columns. See each operator for how it handles null, empty and
duplicate rows; every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from chartspark.llm.decontamination import drop_contaminated
from chartspark.llm.language import drop_unidentified, train_language_model
from chartspark.llm.near_duplicates import drop_near_duplicates
from chartspark.llm.packing import split_into_pieces, pack_pieces
from chartspark.llm.randomness import bootstrap_samples, train_randomness_model
from chartspark.llm.secret_scan import SecretScanner, mask_secrets
from chartspark.llm.tables import read_table
from chartspark.sources.scratch import new_scratch_folder, scratch_step


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match no labelled language.

    If there are no labels or no ``lang`` column, every document containing a letter is kept.
    Duplicate rows are preserved.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. One row is kept per id; rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, either verbatim or paraphrased.

    An item under eight words matches only near its ``answer``, if the table has that column.
    Null and empty texts are kept, and duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with ``[SECRET]``, preserving all rows and null texts."""
    return mask_secrets(
        docs, SecretScanner(train_randomness_model(bootstrap_samples(docs)))
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    A null or empty text yields a piece containing only the end-of-document token. Duplicate rows
    are packed independently.
    """
    return pack_pieces(split_into_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_folder(spark, name)
        with scratch_step(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
