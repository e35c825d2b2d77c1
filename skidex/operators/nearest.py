"""Nearest ski area of every feature, on a sphere.

Positions become points in space, so neither the 180th meridian nor the poles are borders.  Space is
cut into cubes that halve in size level by level.  All features start at the whole sphere, and on each
level a pair of cubes (one of the feature, one of ski areas) gives way to the pairs inside it.  The
cubes' sizes bound the distance from both sides, and a pair that cannot hold the nearest position any
more is dropped.  What is left on the finest level is compared exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skidex.functions import json as J
from skidex.session import stored

EARTH_RADIUS_KM = 6371.0088
NUMBER = r"-?[0-9][0-9.eE+-]*"
BITS = 18  # the finest cubes are some 50 m wide
STEP = 2
ROUNDING = 1e-12  # of coordinates on the unit sphere


def positions(geometry_json: Column) -> Column:
    """Every [longitude, latitude, ...] list of a GeoJSON geometry, at any depth, as lon and lat."""
    plain = F.regexp_replace(geometry_json, r'"bbox"\s*:\s*\[[^\]]*\]', "")
    found = F.regexp_extract_all(plain, F.lit(rf"\[\s*({NUMBER}\s*,\s*{NUMBER})"), F.lit(1))
    pairs = F.transform(F.array_distinct(found), lambda p: F.split(p, r"\s*,\s*").cast("array<double>"))
    return F.transform(pairs, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat")))


def points(features: DataFrame) -> DataFrame:
    """Each position on the unit sphere (x, y, z) and its finest cube (i, j, k), with the features' other columns."""
    keep = [c for c in features.columns if c != "geometry_json"]
    flat = features.select(*keep, F.explode(positions(F.col("geometry_json"))).alias("p"))
    lon, lat = F.radians("p.lon"), F.radians("p.lat")
    space = flat.select(*keep, (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    cube = [F.least(F.floor((F.col(c) + 1) * 2 ** (BITS - 1)), F.lit(2 ** BITS - 1)).cast("long").alias(n) for c, n in zip("xyz", "ijk")]
    return space.select("*", *cube)


def cube(shift: int) -> Column:
    """The cube (i, j, k) of a level as one number."""
    i, j, k = [F.shiftright(c, shift) for c in "ijk"]
    return F.shiftleft(i, 2 * BITS).bitwiseOR(F.shiftleft(j, BITS)).bitwiseOR(k)


def centre(number: str, width: float) -> list[Column]:
    """The middle of a numbered cube on the axes x, y and z."""
    return [(F.shiftright(number, bits).bitwiseAND(F.lit(2 ** BITS - 1)) + 0.5) * width - 1 for bits in (2 * BITS, BITS, 0)]


def apart(a: list[Column], b: list[Column]) -> Column:
    return F.sqrt(sum((p - q) ** 2 for p, q in zip(a, b)))


def nearest(subjects: DataFrame, areas: DataFrame) -> DataFrame:
    """(id, area_id, distance_km) for every subject (id, geometry_json) that has a position.

    The distance is the least great-circle distance between a position of the subject and one of an
    area.  Distances within a micrometre are ties, which go to the lowest area id.  Nothing is returned
    if no area has a position.

    Pairs of cubes are what is shuffled most, so a pair is four numbers: the subject's, both cubes' and
    the most that the subject's distance can be.
    """
    own = stored(points(subjects.withColumn("n", F.monotonically_increasing_id())), "subject-positions")
    # areas that share a position tie there, so it stands for the lowest of them
    others = stored(points(areas).groupBy("x", "y", "z", "i", "j", "k").agg(F.min("id").alias("area_id")), "area-positions")
    pairs = own.select("n").distinct().select("n", F.lit(0).cast("long").alias("own"), F.lit(0).cast("long").alias("other"), F.lit(2 + ROUNDING).alias("most"))
    for shift in range(BITS - STEP, -1, -STEP):
        width = 2.0 ** (shift + 1 - BITS)
        half = math.sqrt(3) / 2 * width + ROUNDING  # from the middle of a cube to its corners
        inside = own.select("n", cube(shift + STEP).alias("own"), cube(shift).alias("own_cube")).distinct()
        # one position in each cube of the areas bounds the distance from above
        around = (others.groupBy(cube(shift + STEP).alias("other"), cube(shift).alias("other_cube"))
                  .agg(F.min(F.struct("x", "y", "z")).alias("at")))
        middle = centre("own_cube", width)
        least = apart(middle, centre("other_cube", width)) - 2 * half
        reached = apart(middle, [F.col(f"at.{c}") for c in "xyz"]) + half
        inner = (pairs.join(inside, ["n", "own"]).join(around, "other").where(least <= F.col("most"))
                 .select("n", "own_cube", "other_cube", F.least("most", reached).alias("most")))
        pairs = (inner.withColumn("most", F.min("most").over(Window.partitionBy("n"))).where(least <= F.col("most"))
                 .select("n", F.col("own_cube").alias("own"), F.col("other_cube").alias("other"), "most"))
    ends = (pairs.drop("most").join(own.select("n", cube(0).alias("own"), F.struct("x", "y", "z").alias("a")), ["n", "own"])
            .join(others.select("area_id", cube(0).alias("other"), F.struct("x", "y", "z").alias("b")), "other"))
    chord = apart([F.col(f"a.{c}") for c in "xyz"], [F.col(f"b.{c}") for c in "xyz"])
    distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))), 9)
    best = ends.groupBy("n").agg(F.min(F.struct(distance.alias("distance_km"), "area_id")).alias("best"))
    return (own.select("n", "id").distinct().join(best, "n").groupBy("id").agg(F.min("best").alias("best"))
            .select("id", "best.area_id", "best.distance_km"))


def without_area(catalog: DataFrame) -> DataFrame:
    """Lifts, runs and spots that name no ski area of the catalog as their parent."""
    rows = catalog.where(F.col("type").isin("lift", "run", "spot")).select("id", "geometry_json", "properties_json")
    parents = F.transform(J.array_at(F.try_parse_json("properties_json"), "$.skiAreas"), lambda a: J.text_at(a, "$.properties.id"))
    named = rows.select("id", F.explode(parents).alias("parent"))
    placed = named.join(catalog.where("type = 'skiArea'").select(F.col("id").alias("parent")), "parent").select("id")
    return rows.drop("properties_json").join(placed, "id", "left_anti")


def nearest_ski_area(catalog: DataFrame) -> DataFrame:
    """The nearest ski area for each feature without one; null where either side has no position."""
    subjects = without_area(catalog)
    found = nearest(subjects, catalog.where("type = 'skiArea'").select("id", "geometry_json"))
    return subjects.select("id").join(found, "id", "left")
