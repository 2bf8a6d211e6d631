"""Joins by distance on the globe, without comparing all pairs.

Points are placed on a unit sphere in space and sorted into cubes. A cube knows
no poles and no date line, and how far a point is from it follows from the
coordinates alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector

#: Halvings of the space around the sphere, and how many of them one step of the search makes.
CUBE_BITS, STEP_BITS = 18, 3
#: People that a cube may hold before its rows are dealt to several tasks.
CROWD = 20_000
#: Allows for rounding when distances in space are compared.
SLACK = 1e-12

AXES = ("x", "y", "z")


def _squared(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, (p * p for p in parts))


def _outside(at: Column, low: Column, width: float) -> Column:
    """How far a coordinate lies outside of [low, low + width]."""
    return F.greatest(low - at, at - low - width, F.lit(0.0))


def _cube(steps: Column | str, bits: int) -> Column:
    """Number of the cube at a depth of ``bits`` halvings, from the three finest steps."""
    step = lambda i: F.shiftright(F.col(steps)[i], CUBE_BITS - bits)
    return F.shiftleft(F.shiftleft(step(0), CUBE_BITS).bitwiseOR(step(1)), CUBE_BITS).bitwiseOR(step(2))


def nearest_target(points: DataFrame, targets: DataFrame, group: str, name: str) -> DataFrame:
    """The nearest of the ``targets`` of the same ``group``, for every distinct point.

    Both have ``group``, ``latitude`` and ``longitude``, without NULLs; targets
    have a ``name`` too. Returns the point with ``target`` (``km``, name,
    latitude and longitude); ties go to the smallest name, then point. Points of
    a group without targets are left out.

    The search starts from one cube around the globe and steps down into smaller
    ones. A cube is dropped once another surely holds something nearer.
    """
    place = ["latitude", "longitude"]
    steps = F.array(*(F.least(F.floor((c + 1) * 2 ** (CUBE_BITS - 1)), F.lit(2**CUBE_BITS - 1)) for c in unit_vector(*place)))
    vector = F.struct(*(c.alias(a) for a, c in zip(AXES, unit_vector(*place))))
    named = targets.groupBy(group, *place).agg(F.min(name).alias(name)).withColumns({"steps": steps, "vector": vector})
    open_ = points.select(group, *place).distinct().withColumns({"own": vector, "cube": F.lit(0).cast("long")})
    for bits in range(STEP_BITS, CUBE_BITS + 1, STEP_BITS):
        width = 2.0 ** (1 - bits)
        low = F.struct(*((F.shiftright(F.col("steps")[i], CUBE_BITS - bits) * width - 1).alias(a) for i, a in enumerate(AXES)))
        cubes = named.groupBy(group, _cube("steps", bits - STEP_BITS).alias("cube"), _cube("steps", bits).alias("inner")).agg(
            F.min(low).alias("low"), F.min("vector").alias("one")
        )
        least = _squared([_outside(F.col(f"own.{a}"), F.col(f"low.{a}"), width) for a in AXES])
        enough = _squared([F.col(f"own.{a}") - F.col(f"one.{a}") for a in AXES])
        reached = open_.join(cubes, [group, "cube"]).select(group, *place, "own", F.col("inner").alias("cube"), least.alias("least"), enough.alias("enough"))
        bound = F.min("enough").over(Window.partitionBy(group, *place))
        open_ = reached.withColumn("bound", bound).where(F.col("least") <= F.col("bound") + SLACK).select(group, *place, "own", "cube")
    found = named.select(group, _cube("steps", CUBE_BITS).alias("cube"), F.struct(name, *place).alias("found"))
    km = great_circle_km(*place, "found.latitude", "found.longitude").alias("km")
    return open_.join(found, [group, "cube"]).groupBy(group, *place).agg(F.min(F.struct(km, "found.*")).alias("target"))


def count_people_near(points: DataFrame, people: DataFrame, group: str, who: str, km: float) -> DataFrame:
    """How many different people of the same ``group`` were within ``km`` of every distinct point.

    Both have ``group``, ``latitude`` and ``longitude``, without NULLs; ``people``
    names them in ``who``. Returns the points with ``n``; points without anyone
    near are left out.

    Cubes are as wide as the radius, so only a point's own cube and those
    around it matter. The people of a crowded cube are dealt to several tasks by
    name, so that each person is still counted in one place.
    """
    place = ["latitude", "longitude"]
    width = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) + SLACK
    steps = lambda: [F.floor(c / width) for c in unit_vector(*place)]
    seen = people.select(group, *place, who).distinct().withColumn("cube", F.array(*steps()))
    sizes = seen.groupBy(group, "cube").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("shares"))
    dealt = seen.join(sizes, [group, "cube"]).select(
        group, "cube", F.pmod(F.xxhash64(who), F.col("shares")).cast("int").alias("share"), who, F.struct(*place).alias("at")
    )
    beside = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    around = points.select(group, *place).distinct().withColumns(dict(zip(AXES, unit_vector(*place))))
    for axis in AXES:
        around = around.withColumn("beside", F.explode(beside)).withColumn(f"{axis}_step", F.floor(F.col(axis) / width) + F.col("beside"))
    gap = _squared([_outside(F.col(a), F.col(f"{a}_step") * width, width) for a in AXES])
    wanted = (
        around.where(gap <= width * width).select(group, *place, F.array(*(f"{a}_step" for a in AXES)).alias("cube"))
        .join(sizes, [group, "cube"]).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    )
    near = wanted.join(dealt, [group, "cube", "share"]).where(great_circle_km(*place, "at.latitude", "at.longitude") <= km)
    return near.groupBy(group, *place).agg(F.count_distinct(who).alias("n"))
