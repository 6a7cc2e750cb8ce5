"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output and the input directory. All but the last return the
columns of ``documents``. Every stage processes texts without truncation, treats null text as empty, passes extra
columns through unchanged regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from adswing.llm.exact_dedup import drop_copies
from adswing.llm.kernels.minhash import MinHashLsh
from adswing.llm.mixing import mix_sources, word_count
from adswing.llm.near_dedup import drop_near_duplicates
from adswing.llm.quality import drop_low_quality, fit_quality_model
from adswing.llm.queries import (
    SOURCE_MIX,
    load_piece_model,
    piece_model_path,
    read_table,
)
from adswing.llm.tokenizer import encode_texts
from adswing.session import build_session, make_scratch_path
from adswing.sources.commits import exists


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    A score of exactly 0.5 passes. If there are no labels, all documents pass. Duplicate rows get the same result.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last). Identical rows collapse to one."""
    return drop_copies(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of five-word shingles and keep the smallest id in each cluster.

    The threshold is inclusive. Rows with a null id or no words are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, MinHashLsh(width=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count.

    Null is a separate source. Copies keep their id, and rows with the same id and source get the same number of copies.
    """
    return mix_sources(docs, SOURCE_MIX, word_count())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and flag whether they decode back to the original text.

    Duplicate rows get the same encoding. Existing ``token_ids``, ``n_tokens`` or ``round_trip`` columns are overwritten.
    """
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("encoding", encode_pieces),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to ``output_dir`` (default: the shared scratch directory).

    With ``resume``, an interrupted run on the same input continues from its first incomplete stage. Output is never
    overwritten: if ``NAME`` is partially written, the stage writes to ``NAME.1``, then ``NAME.2``. Without ``resume``,
    a stage's directory must not exist. If the tokenizer is missing, the run fails before the first stage.
    """
    piece_model_path()
    base_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = (
            _resolve_output_path(spark, f"{base_dir}/{name}")
            if resume
            else f"{base_dir}/{name}"
        )
        if not exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        elif not resume:
            raise FileExistsError(
                f"{path} is left from an earlier run; resume that or name another folder"
            )
        docs = spark.read.parquet(path)
    return docs


def _resolve_output_path(spark: SparkSession, first: str) -> str:
    candidates = (f"{first}.{attempt}" if attempt else first for attempt in count())
    return next(
        path
        for path in candidates
        if exists(spark, f"{path}/_SUCCESS") or not exists(spark, path)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--input", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's result"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has finished there",
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output, args.resume)


if __name__ == "__main__":
    main()
