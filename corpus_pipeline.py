"""Five-stage pipeline that converts raw documents into shuffled token ids.

Each stage consumes the previous stage's output. All but the last preserve the input columns. See `cabledger.llm` for
the handling of null ids, texts, languages and sources, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cabledger.llm import bpe, corpus
from cabledger.llm.exact_dedup import drop_exact_duplicates
from cabledger.llm.groups import checkpoint_rows
from cabledger.llm.language import filter_by_language, fit_profiles
from cabledger.llm.mixing import resample_documents
from cabledger.llm.near_dedup import drop_near_duplicates
from cabledger.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the labelled rows, and drop texts that have no letters or match no profile.

    A row's own label is not used to classify it. Without training data, only texts with no letters are dropped.
    """
    return filter_by_language(docs, fit_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, fold_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of texts linked by five-word shingle similarity >= 0.8.

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size."""
    return resample_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, with digests of the ids and decoded text. Null text counts as empty."""
    return bpe.with_digests(bpe.encode(docs, bpe.Vocabulary.load(), with_decoded=True))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, checkpointing each result as Parquet in the shared directory."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into shuffled token ids.")
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
