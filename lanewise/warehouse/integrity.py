"""Audit star schema integrity and remove duplicates caused by repeated loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, zeroifnull

from lanewise.operators.joins import lookup_join
from lanewise.operators.rows import union_all
from lanewise.operators.sizes import fits_broadcast
from lanewise.storage.editions import write_tables
from lanewise.storage.scratch import materialize, resolve_output_folder
from lanewise.warehouse.keys import first_ids, first_members
from lanewise.warehouse.star import (
    DIMENSIONS,
    FACT_CONTENT_COLUMNS,
    FACT_TABLE,
    Dimension,
    Star,
)


def deduplicate_star(star: Star) -> Star:
    """Deduplicate the dimensions, remap the facts' foreign keys, then deduplicate the facts.

    The first of each set of duplicate members is retained. ``copies`` counts the rows merged into
    each remaining fact. Orphaned foreign keys are left unchanged.
    """
    tables, facts_df = {}, star.facts
    for dimension in DIMENSIONS:
        deduped_df = first_members(star, dimension, dimension.values)
        tables[dimension.table] = deduped_df.select(dimension.id, *dimension.values)
        id_map_df = first_ids(star, dimension, dimension.values).filter(
            f"{dimension.id} != first_id"
        )
        # Few ids are remapped, so once materializing gives the mapping an accurate size, it can be
        # broadcast even if the full dimension cannot.
        id_map_df = id_map_df if fits_broadcast(id_map_df) else materialize(id_map_df)
        facts_df = (
            lookup_join(facts_df, id_map_df, [dimension.id], "left")
            .withColumn(dimension.id, coalesce("first_id", dimension.id))
            .drop("first_id")
        )
    tables[FACT_TABLE] = (
        facts_df.groupBy(*FACT_CONTENT_COLUMNS)
        .agg(F.min("traffic_id").alias("traffic_id"), count("*").alias("copies"))
        .select("traffic_id", *FACT_CONTENT_COLUMNS, "copies")
    )
    return Star(tables)


def audit_dimensions(star: Star) -> DataFrame:
    """Count duplicate and unused members, and matched, orphan and null-key facts per dimension."""
    member_count_dfs = (_count_members(star, dimension) for dimension in DIMENSIONS)
    counts_df = union_all([*member_count_dfs, _count_id_usage(star)])
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    return counts_df.groupBy("dimension").agg(*sum_exprs)


def _count_members(star: Star, dimension: Dimension) -> DataFrame:
    value_counts_df = star.members(dimension).groupBy(*dimension.values).count()
    return value_counts_df.agg(
        lit(dimension.name).alias("dimension"),
        F.sum("count").alias("members"),
        F.sum(col("count") - 1).alias("surplus_members"),
    )


def _count_id_usage(star: Star) -> DataFrame:
    """Return usage counts for each id found in the facts or a dimension table.

    The fact table is scanned once for all five dimensions.
    """
    foreign_keys_df = star.facts.select(
        [col(dimension.id).alias(dimension.name) for dimension in DIMENSIONS]
    )
    referenced_ids_df = foreign_keys_df.unpivot(
        [], foreign_keys_df.columns, "dimension", "id"
    ).withColumn("is_member", lit(False))
    member_id_dfs = (
        star.members(dimension).select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id).alias("id"),
            lit(True).alias("is_member"),
        )
        for dimension in DIMENSIONS
    )
    return (
        union_all([referenced_ids_df, *member_id_dfs])
        .groupBy("dimension", "id")
        .agg(
            count_if(~col("is_member")).alias("facts"),
            F.max("is_member").alias("is_member"),
        )
        .selectExpr(
            "dimension",
            "IF(facts = 0, 1, 0) AS unused_members",
            "IF(id IS NULL, facts, 0) AS null_id_facts",
            "IF(id IS NULL OR is_member, 0, facts) AS orphan_facts",
            "IF(is_member, facts, 0) AS matched_facts",
        )
    )


def repair_repeated_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the star schema without the duplicate members and facts from repeated loads.

    The six tables are written as one snapshot, which can serve as a data folder. Returns the
    deduplicated fact table.
    """
    deduped_star = deduplicate_star(Star.read(spark, data_dir))
    return write_tables(resolve_output_folder(spark, output_dir), deduped_star.tables)[
        FACT_TABLE
    ]


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dimension's duplicate and unused members, and the facts an inner join drops."""
    return audit_dimensions(Star.read(spark, data_dir))
