"""The curation steps over plain JSON-lines text files.

Every job reads the text files of a data root, sets broken lines aside and writes
new files to another folder; its input stays as it is. Lines are checked and
parsed once, into a table that the steps then work on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from longdoc.functions import headings as hf
from longdoc.functions import tokens as tk
from longdoc.operators import ordering as oo
from longdoc.operators import selection as so
from longdoc.operators.fetching import fetch
from longdoc.plans import counting, curation
from longdoc.schema import COUNT_FIELDS, FLAT_SCHEMA, PAPER_COLUMNS, SPLITS
from longdoc.sources import feed as fs
from longdoc.sources import jsonl, storage
from longdoc.sources.tables import materialize

COUNTED, SELECTED = "countedTokens", "selectedSamples"


def load_papers(
    spark: SparkSession,
    data_root: str,
    names: Iterable[str],
    out: str,
    partitions: int | None = None,
    extra: Iterable[T.StructField] = (),
) -> DataFrame:
    """The papers in ``<name>.txt`` files as a table with their ``split``, the name.

    A line is a paper if it passes the checks of delivered lines. The others
    are written with their file name and status to ``<out>/broken_lines``, a
    folder that only appears if there are any. ``partitions`` sets how many
    tasks parse the lines; ``extra`` fields are read beside the paper's own.
    """
    lines = jsonl.read_split_lines(spark, data_root, names)
    if partitions:
        lines = lines.repartition(partitions)
    extra = T.StructType(list(extra))
    checked = fs.classify(lines.withColumnRenamed("split", "name"), "line").withColumn("split", F.col("name"))
    checked = checked.withColumns({f.name: F.from_json("line", extra)[f.name] for f in extra})
    valid = F.col("status") == "ok"
    table = checked.select(
        *PAPER_COLUMNS, *extra.names, "split", "file_name", "status", F.when(~valid, F.col("line")).alias("line"), valid.alias("valid")
    )
    path = storage.run_path(spark, "text_lines")
    table.write.partitionBy("valid").parquet(path)
    loaded = spark.read.schema(table.schema).parquet(path)
    broken = loaded.where("not valid").select("file_name", "status", "line")
    if not broken.isEmpty():
        broken.write.json(f"{out}/broken_lines")
    return loaded.where("valid").select(*PAPER_COLUMNS, *extra.names, "split")


def _new_folder(spark: SparkSession, job: str, data_root: str, out: str | None) -> str:
    return (out or storage.output_path(spark, job, storage.scope_of(data_root))).rstrip("/")


def _write_selection(counted: DataFrame, out: str, cap: int, k: int, seed: int, one_file: bool) -> None:
    """Write the k longest eligible papers of a counted table to ``selectedSamples.txt``, in seeded order."""
    chosen = curation.choose_counted(counted, storage.run_path(counted.sparkSession, "chosen"), cap, k, seed)
    papers = fetch(counted.drop("split"), chosen)
    jsonl.write_file(papers, f"{out}/{SELECTED}.txt", ["position", "article_id"], PAPER_COLUMNS, one_file)


def _write_splits(papers: DataFrame, out: str, seed: int, one_file: bool) -> DataFrame:
    """Write papers to ``train.txt``, ``val.txt`` and ``test.txt`` in seeded order; returns what was written."""
    storage.work_dir(papers.sparkSession)
    split = oo.split_of(oo.id_counts(papers).checkpoint(), seed=seed)
    ordered = papers.withColumns({"split": split, "hash": oo.seed_hash(seed=seed)})
    for name in SPLITS:
        jsonl.write_file(ordered.where(F.col("split") == name), f"{out}/{name}.txt", ["hash", "article_id"], PAPER_COLUMNS, one_file)
    return jsonl.read_splits(papers.sparkSession, out, SPLITS).select(*PAPER_COLUMNS, "split")


def curate_text_files(
    spark: SparkSession,
    data_root: str,
    out: str | None = None,
    counters: Mapping[str, tk.Counter] | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    partitions: int | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Curate ``val.txt`` and ``test.txt`` of a data root into new train, val and test files.

    Writes five files to ``out``, which must not hold them yet:
    ``countedTokens.txt`` (all papers, headings blanked, with body counts),
    ``selectedSamples.txt`` (the k longest eligible papers in seeded order) and
    ``train.txt``, ``val.txt`` and ``test.txt``. Returns the papers of the last
    three with their split.
    """
    out = _new_folder(spark, "curate_text_files", data_root, out)
    papers = load_papers(spark, data_root, ["val", "test"], out, partitions).select(*PAPER_COLUMNS)
    # Counting runs in parallel; the single file is then copied from the finished table.
    counted = materialize(counting.annotate(papers, counters or tk.default_counters()), storage.run_path(spark, "counted"))
    jsonl.write_file(counted, f"{out}/{COUNTED}.txt", one_file=one_file)
    _write_selection(counted, out, cap, k, seed, one_file)
    return _write_splits(load_papers(spark, out, [SELECTED], out), out, seed, one_file)


def select_text_file(
    spark: SparkSession,
    data_root: str,
    out: str | None = None,
    cap: int = so.DEFAULT_CAP,
    k: int = so.DEFAULT_K,
    seed: int = oo.DEFAULT_SEED,
    partitions: int | None = None,
    step: str | None = None,
    one_file: bool = True,
) -> DataFrame:
    """Select and split the papers of ``countedTokens.txt`` without counting them again.

    ``step="select"`` stops after writing ``selectedSamples.txt``, and
    ``step="split"`` starts from that file in the data root. Returns the papers
    of the last files written, with their split.
    """
    if step not in (None, "select", "split"):
        raise ValueError(f"step is {step!r}, not 'select' or 'split'")
    out = _new_folder(spark, "select_text_file", data_root, out)
    if step != "split":
        _write_selection(load_papers(spark, data_root, [COUNTED], out, partitions, COUNT_FIELDS), out, cap, k, seed, one_file)
    if step == "select":
        return jsonl.read_splits(spark, out, [SELECTED])
    source = data_root if step == "split" else out
    return _write_splits(load_papers(spark, source, [SELECTED], out, partitions), out, seed, one_file)


def clean_text_files(
    spark: SparkSession, data_root: str, out: str | None = None, partitions: int | None = None, one_file: bool = True
) -> DataFrame:
    """Remove LaTeX section markers from the headings of ``train.txt``, ``val.txt`` and ``test.txt``.

    Writes three new files to ``out``; returns their papers with their split.
    """
    out = _new_folder(spark, "clean_text_files", data_root, out)
    papers = load_papers(spark, data_root, SPLITS, out, partitions)
    papers = papers.withColumn("section_names", hf.strip_heading_markers("section_names"))
    for name in SPLITS:
        jsonl.write_file(papers.where(F.col("split") == name), f"{out}/{name}.txt", columns=PAPER_COLUMNS, one_file=one_file)
    return jsonl.read_splits(spark, out, SPLITS).select(*PAPER_COLUMNS, "split")


def flatten_text_files(
    spark: SparkSession, data_root: str, out: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Flatten ``train.txt``, ``val.txt`` and ``test.txt`` to plain article and abstract pairs.

    Writes one new folder of JSON lines per split below ``out``, by default
    ``processed/basic`` in the data root; returns their pairs with their split.
    """
    out = (out or f"{data_root.rstrip('/')}/processed/basic").rstrip("/")
    pairs = curation.flatten(load_papers(spark, data_root, SPLITS, out, partitions))
    parts = []
    for name in SPLITS:
        pairs.where(F.col("split") == name).select(*FLAT_SCHEMA.names).write.json(f"{out}/{name}")
        parts.append(jsonl.read_jsonl(spark, f"{out}/{name}", FLAT_SCHEMA).withColumn("split", F.lit(name)))
    return counting.combine(*parts)
