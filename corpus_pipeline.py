"""Filter toxic documents, deduplicate, decontaminate and encode a corpus as token ids.

Part of `cratemart.llm`. Each stage takes the Spark session, the previous stage's output, and the
data directory containing the labels and the benchmark. All stages except the last filter rows and
leave every column unchanged. Null text is treated as empty, duplicate rows are reduced to one, and
empty input produces empty output. Usage: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.llm import bpe
from cratemart.llm.decontamination import drop_contaminated
from cratemart.llm.exact_dedup import drop_exact_duplicates
from cratemart.llm.frames import read_table
from cratemart.llm.near_dedup import drop_near_duplicates
from cratemart.llm.queries import toxicity_model
from cratemart.llm.toxicity import drop_toxic
from cratemart.session import build_session
from cratemart.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`; keep empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at a similarity threshold of 0.8, keeping the smallest id per cluster.

    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids` and `n_tokens` for each row; empty text yields no tokens."""
    encoded_df = bpe.encode(docs, bpe.Vocabulary.load())
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the token ids to a directory that must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(
        args.output_dir, compression="zstd"
    )


if __name__ == "__main__":
    main()
