"""Stored posts with an index of their titles, for many id lookups and title searches.

Posts lie in folders by ranges of ids and are sorted by id within them, with Bloom filters, so a
lookup opens the folders of its ids and reads few row groups there.

The index has a row for every three neighbouring characters of a title, and for the
shorter ends, sorted by these. A keyword of three or more characters can only be in titles
that have all of its triples; a shorter one begins some triple. The posts found so are
then compared with the keyword itself.

Changes rewrite the folders that they touch. An update that was interrupted is completed
by applying it again.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.changelog import semi_lookup
from quayside.session import materialize

IDS_PER_FOLDER = 1_000_000
GRAM = 3
# Up to so many ids are named in the scan's filter; more are joined.
MAX_LISTED_IDS = 2000
POSTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LABELLED_POST) + ", part bigint"
GRAMS = "gram string, postid bigint, part bigint"


def _part() -> Column:
    return F.floor(F.col("postid") / IDS_PER_FOLDER)


def _grams(text: Column) -> Column:
    """Every run of three characters of a text, and the two shorter ones at its end."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array())
    return F.array_distinct(F.transform(places, lambda at: F.substring(text, at, F.lit(GRAM))))


class PostIndex:
    """The posts stored below ``path``: postid, posttype, title and creationdate."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for table, schema in (("posts", POSTS), ("grams", GRAMS)):
            (spark.createDataFrame([], schema).write.mode("ignore").partitionBy("part")
             .parquet(f"{self.path}/{table}"))

    def _read(self, table: str, schema: str) -> DataFrame:
        # A folder without posts still holds a row without an id.
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}").filter("postid IS NOT NULL")

    def posts(self) -> DataFrame:
        return self._read("posts", POSTS).drop("part")

    def upsert(self, posts: DataFrame) -> None:
        """Store ``posts``, one row for each postid, in place of those with the same ids."""
        self._change(posts.select("postid"), posts.select(*schemas.LABELLED_POST.fieldNames()))

    def delete(self, ids: DataFrame) -> None:
        """Remove the posts whose postid is in ``ids``; unknown ids are fine."""
        self._change(ids.select("postid"), self.spark.createDataFrame([], schemas.LABELLED_POST))

    def _change(self, ids: DataFrame, posts: DataFrame) -> None:
        ids = materialize(ids.filter("postid IS NOT NULL").distinct(), "changed-ids")
        touched = ids.select(_part().alias("part")).distinct()
        parts = [row.part for row in touched.collect()]  # one for every million ids
        if not parts:
            return
        stored = self._read("posts", POSTS).filter(F.col("part").isin(parts))
        after = materialize(stored.join(ids, "postid", "left_anti").unionByName(
            posts.filter("postid IS NOT NULL").withColumn("part", _part())), "changed-posts")
        grams = after.select(F.explode(_grams(F.upper("title"))).alias("gram"), "postid", "part")
        for table, rows, order in (("grams", grams, ["gram", "postid"]), ("posts", after, ["postid"])):
            # An empty row for each folder, so that one without posts is rewritten too.
            (rows.unionByName(touched, allowMissingColumns=True)
             .repartitionByRange("part", *order).sortWithinPartitions("part", *order)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option(f"parquet.bloom.filter.enabled#{order[0]}", "true")
             .partitionBy("part").parquet(f"{self.path}/{table}"))

    def lookup(self, ids: DataFrame) -> DataFrame:
        """The posts whose postid is in ``ids``, each once."""
        ids = ids.select("postid").filter("postid IS NOT NULL").distinct()
        few = [row.postid for row in ids.limit(MAX_LISTED_IDS + 1).collect()]
        if len(few) > MAX_LISTED_IDS:
            return semi_lookup(self.posts(), ids, "postid")
        parts = {postid // IDS_PER_FOLDER for postid in few}
        return (self._read("posts", POSTS).filter(F.col("part").isin(*parts) & F.col("postid").isin(*few))
                .drop("part"))

    def candidates(self, keywords: list[str]) -> DataFrame:
        """Posts that the index cannot rule out for each keyword: keyword and postid."""
        wanted = (self.spark.createDataFrame([(k,) for k in set(keywords)], "keyword string")
                  .withColumn("upper", F.upper("keyword"))
                  .withColumn("pieces", F.when(F.char_length("upper") < GRAM, F.array("upper")).otherwise(
                      F.filter(_grams(F.col("upper")), lambda gram: F.char_length(gram) == GRAM))))
        gram = F.col("gram")
        pieces = {piece for row in wanted.collect() for piece in row.pieces}
        asked = reduce(or_, (gram == p if len(p) == GRAM else gram.startswith(p) for p in sorted(pieces)),
                       F.lit(False))
        starts = F.array_distinct(F.transform(F.array(*map(F.lit, range(GRAM + 1))),
                                              lambda size: F.substring(gram, F.lit(1), size)))
        return (self._read("grams", GRAMS).filter(asked).select("postid", F.explode(starts).alias("piece"))
                .join(F.broadcast(wanted.select("keyword", F.size("pieces").alias("needed"),
                                                F.explode("pieces").alias("piece"))), "piece")
                .groupBy("keyword", "postid", "needed").agg(F.count_distinct("piece").alias("found"))
                .filter("found = needed").select("keyword", "postid"))

    def search(self, keywords: list[str]) -> DataFrame:
        """Each keyword with the posts whose title holds it, in any case and without wildcards."""
        candidates = materialize(self.candidates(keywords), "title-candidates")
        found = self.lookup(candidates).join(candidates, "postid")
        return (found.filter(F.contains(F.upper("title"), F.upper("keyword")))
                .select("keyword", *schemas.LABELLED_POST.fieldNames()))
