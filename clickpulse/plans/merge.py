"""Upserts of landed events into Silver and of signups into the user dimension.

Silver keeps what each batch changed: events added, and earlier ones that a
better row for the same event_id replaced. Merging the same rows again
changes nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.behavior import SIGNUP, user_dimension
from clickpulse.operators.cleaning import keep_earliest, silver_rank
from clickpulse.plans.store import current, difference, read_batches, write_batch
from clickpulse.sources import SILVER_COLUMNS, stored

SILVER_SCHEMA = (
    "event_id long, user_id long, event_time timestamp_ntz, event_type string, feature_name string, "
    "platform string, plan_tier string, ingested_at timestamp_ntz, source_file string"
)
_CHANGES = f"{SILVER_SCHEMA}, change int, landed_at timestamp_ntz, landed_in string"
_DIMENSION = "user_id long, first_signup_time timestamp_ntz, signup_month date, signup_tier string, signup_count long"


def _bit(bitmap: str, position: str) -> Column:
    """Whether a bitmap made by bitmap_construct_agg has this bit."""
    octet = F.conv(F.hex(F.expr(f"substring({bitmap}, cast({position} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return octet.bitwiseAND(F.expr(f"shiftleft(1, cast({position} % 8 as int))")) != 0


class Silver:
    """The Silver table of a lake, as changes by batch, with a bitmap of the event ids that each batch added.

    Ids are looked up in the bitmaps, which take one bit for each id where
    ids are numbered densely. Only batches that hold an id again are read.
    The ids whose event was replaced have a table of their own, so that all
    other events are read as they are, without a shuffle.
    """

    def __init__(self, path: str):
        self.events, self.ids, self.replaced = f"{path}/events", f"{path}/ids", f"{path}/replaced"

    def changes(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return read_batches(spark, self.events, _CHANGES, before)

    def read(self, spark: SparkSession) -> DataFrame:
        """The clean events: of all that were added, the best for each event_id."""
        added = self.changes(spark).where("change = 1").select(*SILVER_COLUMNS)
        replaced = read_batches(spark, self.replaced, "event_id long").select("event_id")
        several = added.join(replaced, "event_id", "left_semi").union(added.where("event_id is null"))
        return added.where("event_id is not null").join(replaced, "event_id", "left_anti").union(keep_earliest(several))

    def _held(self, spark: SparkSession, incoming: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
        """The ids of incoming that earlier batches have too, and the events that these added under them."""
        known = read_batches(spark, self.ids, "id_range long, ids binary", batch)
        place = [F.bitmap_bucket_number("event_id").alias("id_range"), F.bitmap_bit_position("event_id").alias("position")]
        merged = known.groupBy("id_range").agg(F.bitmap_or_agg("ids").alias("ids"))
        again = incoming.select("event_id", *place).join(merged, "id_range").where(_bit("ids", "position")).drop("ids")
        again = stored(again, "ids-again")
        batches = [r[0] for r in known.join(again, "id_range").where(_bit("ids", "position")).select("batch_id").distinct().collect()]
        added = self.changes(spark).where(F.col("batch_id").isin(batches) & (F.col("change") == 1))
        return again.select("event_id"), added.join(again, "event_id", "left_semi").select(*SILVER_COLUMNS)

    def merge(self, spark: SparkSession, rows: DataFrame, batch: int) -> DataFrame:
        """Upsert usable rows (any number for each event_id) as this batch; returns what changed.

        landed_at and landed_in tell when and in which file the row landed
        that made the change. Events with a new id are added as they are;
        only the others are compared with what Silver holds.
        """
        incoming = stored(keep_earliest(rows.select(*SILVER_COLUMNS)), "incoming")
        again, held = self._held(spark, incoming, batch)
        landed = [F.col("ingested_at").alias("landed_at"), F.col("source_file").alias("landed_in")]
        new = incoming.join(again, "event_id", "left_anti").select(*SILVER_COLUMNS, F.lit(1).alias("change"), *landed)
        both = held.withColumn("held", F.lit(True)).unionByName(incoming.join(again, "event_id", "left_semi").withColumn("held", F.lit(False)))
        best = both.groupBy("event_id").agg(F.min(F.when(F.col("held"), silver_rank())).alias("old"), F.min(silver_rank()).alias("new"))
        change = lambda row, by: F.struct(F.col(row).alias("row"), F.lit(by).alias("change"))
        best = best.where(~F.col("old").eqNullSafe(F.col("new"))).select(
            "event_id", F.col("new.ingested_at").alias("landed_at"), F.col("new.source_file").alias("landed_in"),
            F.explode(F.array(change("new", 1), change("old", -1))).alias("c"),
        )
        best = best.where("c.row is not null")
        better = best.select("event_id", *[f"c.row.{c}" for c in SILVER_COLUMNS[1:]], "c.change", "landed_at", "landed_in")
        write_batch(new.unionByName(better), self.events, batch)
        changed = self.changes(spark).where(F.col("batch_id") == batch)
        write_batch(changed.where("change = -1").select("event_id"), self.replaced, batch)
        ids = changed.where("change = 1").groupBy(F.bitmap_bucket_number("event_id").alias("id_range"))
        write_batch(ids.agg(F.bitmap_construct_agg(F.bitmap_bit_position("event_id")).alias("ids")), self.ids, batch)
        return changed


class UserDimension:
    """The user dimension of a lake, as changes by batch."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        columns = [c.split()[0] for c in _DIMENSION.split(", ")]
        return current(read_batches(spark, self.path, f"{_DIMENSION}, change int", before), columns)

    def __call__(self, spark: SparkSession, batch: int, changed: DataFrame, silver: Silver) -> None:
        """Work out the users anew who gained or lost a signup, from all of their signups."""
        users = changed.where(F.col("event_type") == SIGNUP).select("user_id").distinct()
        signups = silver.changes(spark).where((F.col("event_type") == SIGNUP) & (F.col("batch_id") <= batch)).join(users, "user_id", "left_semi")
        old = self.read(spark, batch).join(users, "user_id", "left_semi")
        write_batch(difference(old, user_dimension(current(signups, SILVER_COLUMNS))), self.path, batch)
