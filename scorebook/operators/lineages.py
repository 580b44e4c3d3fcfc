"""Clubs as groups of names, linked by renames and spelling variants over any number of steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from scorebook.functions.text import folded
from scorebook.session import shared_root


def linked_groups(members: DataFrame) -> DataFrame:
    """(node, label) for ``members`` (node, link): nodes that share a link, directly or over others, share a label.

    The label is the smallest node. Each round takes the smallest label over every
    link, hands it to the node that was the label so far, and then takes the label of
    that label, so the far ends of a chain meet in few rounds.
    Rounds are written below ``spark.checkpoint.dir`` rather than checkpointed: a
    table that is read has its true size, while size estimates of checkpointed joins
    multiply from round to round. Only the number of changes reaches the driver.
    """
    spark = members.sparkSession
    path = f"{shared_root(spark)}/scorebook/linked-groups/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    members = stored(members.distinct(), "members")
    labels = stored(members.select("node", F.col("node").alias("label")).distinct(), "labels")
    changed, number = 1, 0
    while changed:
        number += 1
        over_links = (members.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
                      .join(members, "link").groupBy("node").agg(F.min("label").alias("near")))
        # a node and the node it is labelled with both take the smallest label nearby
        taken = (labels.join(over_links, "node")
                 .select(F.explode(F.array(F.struct("node", "near"), F.struct(F.col("label").alias("node"), "near"))).alias("to"))
                 .groupBy("to.node").agg(F.min("to.near").alias("near")))
        taken = stored(taken, f"taken-{number}")
        further = taken.select(F.col("node").alias("near"), F.col("near").alias("far"))
        smallest = F.least("near", "far")
        moved = stored(taken.join(further, "near").join(labels, "node").select(
            "node", smallest.alias("label"), (smallest != F.col("label")).alias("moved")), f"round-{number}")
        changed = moved.filter("moved").count()
        labels = moved.drop("moved")
    return labels


def club_lineages(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct name with its club's present name and number of names.

    Two names belong together if an alias row holds both or if they differ in case,
    spacing and punctuation only. The present name is the smallest that others were
    renamed to and that was not renamed itself, or else the smallest of all.
    """
    renames = aliases.select("name", "franchise").distinct()
    renamed = renames.select(F.explode(F.array("name", "franchise")).alias("node"),
                             F.concat(F.lit("renamed "), F.to_json(F.struct("name", "franchise"))).alias("link"))
    names = teams.select(F.col("name").alias("node")).unionByName(renamed.select("node")).filter("node is not null").distinct()
    spelled = names.select("node", F.when(folded(F.col("node")) != "", F.concat(F.lit("spelled "), folded(F.col("node"))))
                           .otherwise(F.concat(F.lit("only "), F.col("node"))).alias("link"))
    groups = linked_groups(spelled.unionByName(renamed.filter("node is not null")))
    present = (renames.select(F.col("franchise").alias("node")).distinct()
               .join(renames.select(F.col("name").alias("node")), "node", "left_anti").withColumn("present", F.lit(True)))
    clubs = (groups.join(present, "node", "left").groupBy("label")
             .agg(F.coalesce(F.min(F.when(F.col("present"), F.col("node"))), F.min("node")).alias("club"),
                  F.count(F.lit(1)).alias("names")))
    return groups.join(clubs, "label").select(F.col("node").alias("name"), "club", "names")
