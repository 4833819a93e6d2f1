"""Links across a migration: known places get made-up new keys, or lose their past, and must be told apart."""

from pyspark.sql import functions as F

from storeline.operators.migration import link_migrated_places
from storeline.operators.places import place_records
from storeline.sources.feeds import feed_lines, read_table


def test_places_with_new_keys_are_linked_and_new_sites_are_not(spark, data_dir):
    folder = f"{data_dir.rsplit('/', 1)[0]}/sf0.01"
    lines, migrated = feed_lines(spark, folder), read_table(spark, folder, "migrated_lines")
    keys = [place_records(t).select("brand", "place_id").distinct() for t in (lines, migrated)]
    both = keys[0].join(keys[1], ["brand", "place_id"]).withColumn("part", F.pmod(F.xxhash64("place_id"), F.lit(5))).persist()
    place = r'"placeId": ?"?([^",}]+)"?'
    part = F.pmod(F.xxhash64(F.regexp_extract("body", place, 1)), F.lit(5))
    renamed = migrated.withColumn("body", F.when(part == 0, F.regexp_replace("body", place, '"placeId":"new $1"')).otherwise(F.col("body")))
    cut = lines.where("body is not null").where(~((part == 1) & F.col("body").rlike(place)))
    links = link_migrated_places(cut, renamed).persist()
    assert links.where("probability < 0.5 or probability > 1").isEmpty() and links.count() == links.select("brand", "place_id").distinct().count()
    moved, gone = both.where("part = 0"), both.where("part = 1")
    found = moved.join(links.withColumn("place_id", F.regexp_extract("place_id", "^new (.*)", 1)), ["brand", "place_id"])
    right, linked = found.where("place_id = old_place_id").count(), found.count()
    assert right >= 0.9 * moved.count() and linked - right <= 0.05 * moved.count()
    assert gone.join(links, ["brand", "place_id"]).count() <= 0.05 * gone.count()
