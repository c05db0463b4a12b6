"""ETL runs: build, check and load the warehouse.

* ``checked_append``   build from an extract, check keys, references and
  bounds against the built tables and the target, and append the three
  tables (parents first) only when nothing is violated;
* ``quarantine_build`` set aside records that break a warehouse rule, with
  the reason, and build the warehouse from the rest;
* ``two_extract_build`` the main and the supplementary extract as one build;
* ``school_dim_upsert``, ``location_dim_merge``, ``new_facts`` work out how a stored
  warehouse grows (``loads`` publishes it);
* ``jdbc_load``        the checked build appended to a relational database.

Built tables are persisted while they are checked and written: the ids are
deterministic, so a lost block is recomputed to the same values.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.numbers import INT32_MAX, INT32_MIN, is_number, try_int
from padron.operators.constraints import duplicate_keys, orphan_references, text_too_long
from padron.operators.keys import latest_per_key, null_safe_lookup
from padron.operators.numbering import number_rows
from padron.plans import registry as reg
from padron.session import new_work_dir
from padron.sources.tables import read_table, table_path
from padron.sources.warehouse import append_tables, resumable_load, write_table

TABLE_COLUMNS = {
    "dim_ubicacion": reg.DIM_LOCATION_COLUMNS,
    "dim_institucion": reg.DIM_INSTITUTION_COLUMNS,
    "fact_matricula": reg.FACT_COLUMNS,
}

# Text bounds of the clean record, as the warehouse declares them.
RECORD_TEXT_BOUNDS = (
    ("anio_lectivo", 50), ("zona", 50), ("regimen_escolar", 50), ("sostenimiento", 50),
    ("area", 50), ("provincia", 100), ("canton", 100), ("parroquia", 100),
    ("nivel_educacion", 100), ("nombre_institucion", 255),
)


def _persist(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in tables.items()}


def _unpersist(tables: Mapping[str, DataFrame]) -> None:
    for v in tables.values():
        v.unpersist()


def _existing(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    try:
        return read_table(spark, target, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# ---------------------------------------------------------------- checks of a build


def build_violations(built: Mapping[str, DataFrame],
                     existing: Mapping[str, DataFrame | None] | None = None) -> DataFrame:
    """Every rule a build breaks, one row per (rule, table, column, value).

    Rules: primary keys unique and non-null (keys already in the target
    count), references with a parent among built or existing parents, text
    within its declared length (trailing spaces ignored), integers within 32
    bits.
    """
    existing = existing or {}
    parts = []
    for table, key in reg.PRIMARY_KEYS.items():
        prior = existing.get(table)
        prior_keys = prior.select(key) if prior is not None else None
        parts.append(duplicate_keys(built[table], key, prior_keys).select(
            F.lit("primary_key").alias("rule"), F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"), F.col("key_value").alias("bad_value"), "rows"))
    for child, column, parent, parent_key in reg.FOREIGN_KEYS:
        parents = built[parent].select(parent_key)
        if existing.get(parent) is not None:
            parents = parents.unionByName(existing[parent].select(parent_key))
        parts.append(orphan_references(built[child], column, parents, parent_key).select(
            F.lit("foreign_key").alias("rule"), F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"), "bad_value", "rows"))
    for table, spec in reg.WAREHOUSE_SPEC.items():
        parts.append(_bound_cells(built[table], table, spec))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _bound_cells(df: DataFrame, table: str, spec) -> DataFrame:
    """Out-of-bound values of every bounded column of ``df``, counted in one pass.

    Each row yields one cell per violated bound (usually none), so the scan
    is shared by all columns and only violating values reach the shuffle.
    """
    cells = []
    for col, kind, length in spec:
        value = F.col(col).cast("string")
        if kind == "text":
            bad, rule = F.col(col).isNotNull() & text_too_long(col, length), "length"
        elif kind == "int":
            bad = F.col(col).isNotNull() & ~F.col(col).between(F.lit(INT32_MIN), F.lit(INT32_MAX))
            rule = "range"
        else:
            # A checked build leaves a ratio beyond NUMERIC(10,2) null.
            bad, rule, value = F.col(col).isNull(), "range", F.lit(None).cast("string")
        cells.append(F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                          value.alias("bad_value"))))
    flagged = df.select(F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c"))
    return (flagged.groupBy("c.rule", "c.column_name", "c.bad_value").agg(F.count(F.lit(1)).alias("rows"))
            .select("rule", F.lit(table).alias("table_name"), "column_name", "bad_value", "rows"))


def checked_append(spark: SparkSession, raw: DataFrame, target: str, report: str) -> DataFrame:
    """Build from ``raw``, check, and append to ``target`` only if nothing is violated.

    The violations are written to ``report`` (a folder) and returned; with
    none, the three tables are appended parents first and nothing is
    returned. Integers are parsed wide so that an out-of-range value is a
    reported violation rather than a failed cast.
    """
    clean = reg.clean_registry(raw, int_type="long")
    built = _persist(reg.build_warehouse(clean, ratio_overflow="null"))
    existing = {t: _existing(spark, target, t) for t in reg.LOAD_ORDER}
    violations = build_violations(built, existing)
    violations.write.mode("overwrite").parquet(report)
    found = spark.read.parquet(report)
    if found.limit(1).count() == 0:
        typed = {t: _typed(built[t], t) for t in reg.LOAD_ORDER}
        append_tables(typed, target, reg.LOAD_ORDER, TABLE_COLUMNS)
    _unpersist(built)
    return found


def _typed(df: DataFrame, table: str) -> DataFrame:
    """Cast a checked table to its stored types (integers to 32 bits)."""
    casts = []
    for col, kind, _ in reg.WAREHOUSE_SPEC[table]:
        if kind == "int" and col not in ("id_ubicacion", "id_matricula"):
            casts.append(F.col(col).cast("int").alias(col))
        else:
            casts.append(F.col(col))
    return df.select(*casts)


# ---------------------------------------------------------------- quarantine


def record_reasons(text: DataFrame, rules: str = "all") -> DataFrame:
    """Clean records with ``reasons``: the warehouse rules each breaks.

    Integer columns are parsed: missing becomes 0, and what is no number of 32 bits
    null. ``rules='numbers'`` checks only these columns.
    """
    counts = [c for c in text.columns if c in reg.INTEGER_COLUMNS]
    # Parsed in a step of its own, as every number is looked at several times.
    parsed = text.select("*", *[try_int(c).alias(f"__{c}") for c in counts])
    # What is wrong with a record is worked out only where something is: (whether, reason).
    rules_broken = [(F.col(c).isNotNull() & F.col(f"__{c}").isNull(),
                     F.when(is_number(c), F.lit("out_of_range")).otherwise(F.lit("not_a_number"))) for c in counts]
    if rules == "all":
        text_long = F.lit(False)
        for col, n in RECORD_TEXT_BOUNDS:
            if col in text.columns:
                text_long = text_long | F.coalesce(text_too_long(col, n), F.lit(False))
        rules_broken += [(F.col("cod_amie").isNull(), F.lit("no_code")),
                         (F.coalesce(text_too_long("cod_amie", 20), F.lit(False)), F.lit("code_too_long")),
                         (text_long, F.lit("text_too_long"))]
    # Without a lambda, which Spark would interpret for every record, the whole check is compiled.
    # Most records have no fault and need no list put together.
    none = F.array().cast("array<string>")
    faulty = reduce(or_, (broken for broken, _ in rules_broken), F.lit(False))
    faults = F.array(*[F.when(broken, reason) for broken, reason in rules_broken])
    reasons = F.when(faulty, F.array_except(faults, F.array(F.lit(None).cast("string")))).otherwise(none)
    cols = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.col(f"__{c}")).alias(c) if c in counts else F.col(f"`{c}`")
            for c in text.columns]
    return parsed.select(*cols, reasons.alias("reasons"))


def stored_records(checked: DataFrame) -> DataFrame:
    """Checked records with ``reasons``, stored for the tables built from them.

    A build reads its records many times; stored, they are parsed and checked
    once. Per-sex counts that the extract lacks are null.
    """
    cols = [F.col(f"`{c}`") for c in checked.columns]
    cols += [F.lit(None).cast("int").alias(c) for c in reg.OPTIONAL_COUNTS if c not in checked.columns]
    spark = checked.sparkSession
    folder = new_work_dir(spark, "checked-records")
    write_table(checked.select(*cols), folder, "records", "overwrite")
    return read_table(spark, folder, "records")


def kept_records(stored: DataFrame) -> DataFrame:
    """Stored records without a reason to set them aside, as clean ones."""
    return stored.where(F.size("reasons") == 0).drop("reasons")


def quarantine_build(raw: DataFrame, rules: str = "all") -> tuple[DataFrame, DataFrame]:
    """(quarantined records with reasons, clean kept records)."""
    stored = stored_records(record_reasons(reg.clean_text_records(raw), rules))
    quarantined = (stored.where(F.size("reasons") > 0)
                   .select(reg.POSITION, reg.SOURCE_FILE, F.explode("reasons").alias("reason")))
    return quarantined, kept_records(stored)


def overwrite_warehouse(clean: DataFrame, target: str) -> None:
    """Build the three tables from clean records and overwrite those at ``target``, parents first.

    Schools look up their location in the written table.
    """
    spark = clean.sparkSession
    write_table(reg.dim_location(clean), target, "dim_ubicacion", "overwrite", reg.DIM_LOCATION_COLUMNS)
    schools = reg.dim_institution(clean, read_table(spark, target, "dim_ubicacion"))
    write_table(schools, target, "dim_institucion", "overwrite", reg.DIM_INSTITUTION_COLUMNS)
    write_table(reg.fact_enrolment(clean), target, "fact_matricula", "overwrite", reg.FACT_COLUMNS)


def quarantine_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Quarantine bad records, build from the rest, overwrite the warehouse.

    The quarantine is written to ``<target>/quarantine.parquet``; the three
    tables are overwritten (the fact partitioned by school year). A rerun on
    the same input writes the same tables.
    """
    quarantined, kept = quarantine_build(raw)
    write_table(quarantined, target, "quarantine", "overwrite")
    overwrite_warehouse(kept, target)
    return read_table(spark, target, "quarantine")


def resumable_quarantine_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """The quarantine build loaded so that a stopped load completes on rerun.

    Returns the finished fact table as stored in ``target``.
    """
    quarantined, kept = quarantine_build(raw)
    built = _persist({**reg.build_warehouse(kept), "quarantine": quarantined})
    resumable_load(built, target, ("quarantine", *reg.LOAD_ORDER),
                   {**TABLE_COLUMNS, "quarantine": ("src_line", "source_file", "reason")})
    _unpersist(built)
    return read_table(spark, target, "fact_matricula").select(*reg.FACT_COLUMNS)


# ---------------------------------------------------------------- two extracts


#: Added to positions of the second extract, so that they follow all of the first.
_SECOND = 1 << 62


def two_extract_build(main: DataFrame, annex: DataFrame,
                      names: tuple[str, str] = ("registro", "registro_anexo")) -> dict[str, DataFrame]:
    """Both extracts cleaned (numeric faults quarantined) and built as one warehouse.

    Records of ``main`` come first in file order, then those of ``annex``.
    The union's fact ids run 1..N in that order, and the dimensions take
    first appearance in the same order. Returns the three tables, the fact
    with an ``extract`` column, and the quarantined records.
    """
    q_main, k_main = quarantine_build(main, rules="numbers")
    q_annex, k_annex = quarantine_build(annex, rules="numbers")
    both = k_main.unionByName(k_annex.withColumn(reg.POSITION, F.col(reg.POSITION) + F.lit(_SECOND)))
    extract = F.when(F.col(reg.POSITION) < F.lit(_SECOND), names[0]).otherwise(names[1])
    facts = number_rows(reg.fact_measures(both), reg.POSITION, "id_matricula").withColumn("extract", extract)
    locations = reg.dim_location(both)
    quarantined = (q_main.withColumn("extract", F.lit(names[0]))
                   .unionByName(q_annex.withColumn("extract", F.lit(names[1]))))
    return {"dim_ubicacion": locations, "dim_institucion": reg.dim_institution(both, locations),
            "fact_matricula": facts, "quarantine": quarantined}


def two_extract_load(spark: SparkSession, main: DataFrame, annex: DataFrame, target: str) -> DataFrame:
    """Load both extracts into one warehouse at ``target``; returns the facts with their extract."""
    built = two_extract_build(main, annex)
    # Only the locations are read again, by the schools; facts are written as they are built.
    locations = built["dim_ubicacion"].persist(StorageLevel.MEMORY_AND_DISK)
    columns = {**TABLE_COLUMNS, "fact_matricula": (*reg.FACT_COLUMNS, "extract")}
    write_table(built["quarantine"], target, "quarantine", "overwrite")
    for name in reg.LOAD_ORDER:
        write_table(built[name], target, name, "overwrite", columns[name])
    locations.unpersist()
    return read_table(spark, target, "fact_matricula").select(
        "id_matricula", "extract", *[c for c in reg.FACT_COLUMNS if c != "id_matricula"])


# ---------------------------------------------------------------- growing a stored warehouse


def _smallest_id_per_tuple(locations: DataFrame) -> DataFrame:
    return locations.groupBy(*reg.LOCATION_COLUMNS).agg(F.min("id_ubicacion").alias("id_ubicacion"))


def location_dim_merge(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored locations plus the clean records' new tuples, numbered after the greatest stored id."""
    max_id = stored.agg(F.max("id_ubicacion")).first()[0] or 0
    seen = reg.distinct_locations(clean)
    known = stored.select(*reg.LOCATION_COLUMNS)
    cond = [seen[c].eqNullSafe(known[c]) for c in reg.LOCATION_COLUMNS]
    new = seen.join(known, cond, "left_anti")
    numbered = number_rows(new, "__first", "id_ubicacion", max_id + 1).select(*reg.DIM_LOCATION_COLUMNS)
    return stored.select(*reg.DIM_LOCATION_COLUMNS).unionByName(numbered)


def school_dim_upsert(stored_inst: DataFrame, merged_loc: DataFrame, clean: DataFrame) -> DataFrame:
    """Type-1 merge: registry schools take their newest attributes; others stay as stored."""
    newest = latest_per_key(clean.where(F.col("cod_amie").isNotNull()), "cod_amie", "anio_lectivo",
                            reg.POSITION).select("cod_amie", *reg.SCHOOL_ATTRIBUTES, *reg.LOCATION_COLUMNS)
    located = null_safe_lookup(newest, _smallest_id_per_tuple(merged_loc), reg.LOCATION_COLUMNS,
                               "id_ubicacion").select(*reg.DIM_INSTITUTION_COLUMNS)
    untouched = stored_inst.join(newest.select("cod_amie"), "cod_amie", "left_anti")
    return untouched.select(*reg.DIM_INSTITUTION_COLUMNS).unionByName(located)


def new_facts(stored_fact: DataFrame, clean: DataFrame) -> DataFrame:
    """Facts of school years newer than the stored ones, ids after the greatest stored id."""
    r = stored_fact.agg(F.max("anio_lectivo").alias("y"), F.max("id_matricula").alias("i")).first()
    newer = clean.where(F.col("anio_lectivo").isNotNull())
    if r["y"] is not None:
        newer = newer.where(F.col("anio_lectivo") > F.lit(r["y"]))
    return reg.fact_enrolment(newer, start=(r["i"] or 0) + 1)


# ---------------------------------------------------------------- declared tables

_TYPES = {"text": ("text", "string"), "int": ("integer", "int"), "ratio": ("decimal", "decimal(10,2)")}


def create_tables(spark: SparkSession, stored: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the warehouse tables with their declared columns and describe them, one row per column.

    Keys, references and lengths are declared, not enforced. The tables are
    read back by their declared types. They are not partitioned, which
    would turn an empty school year into null.
    """
    references = {(child, column): parent for child, column, parent, _ in reg.FOREIGN_KEYS}
    parts = []
    for table in reg.LOAD_ORDER:
        spec = reg.WAREHOUSE_SPEC[table]
        types = {c: "long" if c in ("id_ubicacion", "id_matricula") else _TYPES[kind][1] for c, kind, _ in spec}
        path = table_path(target, table)
        stored[table].select(*[F.col(c).cast(t) for c, t in types.items()]).write.mode("overwrite").parquet(path)
        filled = spark.read.schema(", ".join(f"{c} {t}" for c, t in types.items())).parquet(path)
        counts = filled.agg(*[F.count(c).alias(c) for c in types])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(at).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(_TYPES[kind][0]).alias("data_type"), F.lit(length).cast("int").alias("max_length"),
                     F.lit(at == 1).alias("is_key"),
                     F.lit(references.get((table, c))).cast("string").alias("references_table"),
                     F.col(c).alias("non_null"))
            for at, (c, kind, length) in enumerate(spec, start=1)])).alias("c")).select("c.*"))
    return parts[0].union(parts[1]).union(parts[2])


# ---------------------------------------------------------------- JDBC


def jdbc_load(spark: SparkSession, raw: DataFrame, url: str, properties: Mapping[str, str],
              run: str) -> DataFrame:
    """Quarantine bad records and append the build of the rest to a relational database.

    The quarantine and the violations found are written to the folder
    ``run``. Every check runs before any row is sent; a violation raises and sends
    nothing. Tables are appended by column name, parents first. Each
    partition is inserted in one transaction, so a failed task leaves
    nothing behind and its retry inserts the partition once. The target
    tables must exist and declare their keys, so that a task lost after its
    commit fails the retry loudly instead of inserting twice.
    """
    def target(name: str) -> DataFrame:
        return spark.read.jdbc(url, name, properties=dict(properties))

    quarantined, kept = quarantine_build(raw)
    write_table(quarantined, run, "quarantine", "overwrite")
    built = _persist(reg.build_warehouse(kept))
    try:
        violations = build_violations(built, {t: target(t) for t in reg.LOAD_ORDER})
        write_table(violations, run, "violations", "overwrite")
        n = read_table(spark, run, "violations").count()
        if n:
            raise ValueError(f"{n} warehouse rule violations; nothing was sent (see {run})")
        counts = []
        for name in reg.LOAD_ORDER:
            before = target(name).count()
            built[name].select(*TABLE_COLUMNS[name]).write.mode("append").option(
                "isolationLevel", "READ_COMMITTED").jdbc(url, name, properties=dict(properties))
            counts.append((name, target(name).count() - before))
    finally:
        _unpersist(built)
    return spark.createDataFrame(counts, "table_name string, rows long")


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    try:
        spark.read.parquet(table_path(folder, name)).schema
    except Exception:
        return False
    return True
