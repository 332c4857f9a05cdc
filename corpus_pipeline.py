"""Build training sequences from raw documents: language ID, line dedup, near dedup, decontamination, packing.

``sf_dir`` is a directory containing the ``documents`` and ``benchmark`` tables. Each stage consumes the full
output of the previous one. All stages except the last preserve the input columns, and empty input yields empty
output. Texts are never truncated. Extra columns pass through until packing, regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import Location, OwnFolder, escape_glob
from tripflow.llm.boilerplate import drop_boilerplate_lines
from tripflow.llm.decontamination import drop_contaminated
from tripflow.llm.language_id import train_language_centroids
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.packing import pack, sequences, tokenize_into_pieces
from tripflow.llm.queries import read_documents, read_table, load_standard_vocabulary
from tripflow.llm.texts import configure_arrow_batch_size
from tripflow.session import build_session
from tripflow.workspace import materialize, passing_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language centroids on the labelled documents and drop documents that match no centroid.

    Null texts and texts without letters are also dropped. Labels and ids are not required to pass the
    filter, and duplicate rows are kept or dropped together.
    """
    configure_arrow_batch_size(spark)
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return (
        train_language_centroids(docs)
        .identify(wrapped_df)
        .filter("not rejected")
        .select("row.*")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its texts and recompute ``n_chars``.

    All rows are kept, including those with empty or null text. Rows with a null source are treated as one site,
    duplicate rows count as one page, and a line exactly at the frequency threshold is kept.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Texts without words and rows with a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Matching uses only the text, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into pieces of token ``ids`` and assign each a position in a 1,024-token sequence.

    A null or empty text becomes a single end-of-text token. All rows are packed, including duplicates and null ids.
    """
    return pack(tokenize_into_pieces(docs, load_standard_vocabulary())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with passing_tables() as keep_only:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
            keep_only(docs)
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, target: str) -> dict[str, str]:
    """Write each stage's output and the padded ``sequences`` under ``target``. Return their paths by stage name.

    A rerun resumes after the last completed stage, so use a separate target for each corpus.
    Each attempt writes to a new directory; nothing in ``target`` is overwritten or deleted.
    """
    docs = read_documents(spark, sf_dir)
    stage_dirs = {}
    for name, stage in [
        *STAGES,
        ("sequences", lambda _spark, packed_df, _sf_dir: sequences(packed_df)),
    ]:
        stage_dirs[name] = _find_completed_stage_dir(spark, target, name)
        if stage_dirs[name] is None:
            stage_dirs[name] = OwnFolder(spark, target, name).path
            with passing_tables() as keep_only:
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    stage_dirs[name]
                )
                keep_only()
        docs = spark.read.parquet(escape_glob(stage_dirs[name]))
    return stage_dirs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn raw documents into training sequences, and show how many rows each stage has left where."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "target", help="a folder for the results; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    for name, stage_dir in run_pipeline(spark, args.folder, args.target).items():
        print(
            f"{name:16}{spark.read.parquet(escape_glob(stage_dir)).count():14}  {stage_dir}"
        )


def _find_completed_stage_dir(
    spark: SparkSession, target: str, name: str
) -> str | None:
    attempt_dirs = (
        f"{target}/{child}"
        for child in Location(spark, target).children()
        if child.startswith(f"{name}-")
    )
    return next(
        (path for path in attempt_dirs if Location(spark, f"{path}/_SUCCESS").exists()),
        None,
    )


if __name__ == "__main__":
    main()
