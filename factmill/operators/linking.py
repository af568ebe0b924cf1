"""Entity resolution: group company ids that are linked by shared filing names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from factmill.functions.filings import entity
from factmill.functions.text import normalize
from factmill.operators.components import connected_components
from factmill.sources.storage import materialize


def link_companies(filings: DataFrame) -> DataFrame:
    """Map each ``entity`` to its group's smallest entity, entity count and filing count."""
    name_counts = materialize(
        filings.groupBy(entity().alias("entity"), normalize("company").alias("name"))
        .count()
        .filter(col("entity") != ""),
        "company-names",
    )
    # Linking to the smallest entity with the same name needs one edge per entity, not per pair.
    entity_names = name_counts.filter(col("name") != "")
    name_roots = entity_names.groupBy("name").agg(F.min("entity").alias("root"))
    edges = entity_names.join(name_roots, "name").select(
        col("entity").alias("node"), "root"
    )

    members = (
        name_counts.groupBy("entity")
        .agg(F.sum("count").alias("own_filings"))
        .join(
            connected_components(edges).withColumnRenamed("node", "entity"),
            "entity",
            "left",
        )
        .withColumn("group_entity", coalesce("root", "entity"))
    )
    groups = members.groupBy("group_entity").agg(
        count("*").alias("n_entities"), F.sum("own_filings").alias("n_filings")
    )
    return members.join(groups, "group_entity").select("entity", *groups.columns)
