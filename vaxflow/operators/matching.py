"""Find patient registrations that describe the same person despite misspellings and changed details.

Probabilistic record linkage. Registrations with the same details form one *profile*, so that
copies are compared once. Two profiles are compared if they share a blocking key, such as the
surname with the birth date. Where a key is held by more than ``limit`` profiles, sharing it says
little, and profiles must agree in one more detail, and so on.

Each compared pair gets a level of agreement for each detail: equal, nearly equal, or different. How often
people agree by chance is measured on profiles paired at random; how often registrations of one
person agree is learnt from the compared pairs by expectation-maximisation. Only the counts of
level patterns reach the driver, and there are at most a few thousand patterns at any size.

Defined results: details that are NULL or empty count neither for nor against a match, and
registrations without any detail match nothing; exact repeats of a row are one registration;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.plans.output import fresh_output_dir, write_and_read

# What a profile holds. The blocking keys are pairs of these that misspellings, moves and
# corrections seldom change together.
DETAILS = ["given", "surname", "born", "email", "house", "name", "street", "zip", "city", "sex", "ethnicity"]
BLOCKING_KEYS = [("given", "born"), ("surname", "born"), ("given", "email"), ("surname", "email"), ("given", "house"),
                 ("surname", "house"), ("born", "house")]
COMPARED = {"name": 4, "street": 3, "born": 3, "email": 2, "place": 3, "sex": 2, "ethnicity": 2}  # levels of each
CHANCE_PAIRS = 10  # random partners of each profile
PROFILES_PER_GROUP = 5000  # profiles among which random partners are drawn


def details(patients: DataFrame) -> dict[str, Column]:
    """The compared details in one spelling: lower case, single spaces, NULL for empty."""
    def plain(text: str) -> Column:
        return F.nullif(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), F.lit(""))

    name, street = plain("Name"), plain("Street")
    return {
        "given": F.substring_index(name, " ", 1), "surname": F.substring_index(name, " ", -1),
        "born": F.col("DateOfBirth"), "email": plain("Email"),
        "house": F.nullif(F.regexp_extract(street, "^[0-9]+", 0), F.lit("")), "name": name, "street": street,
        "zip": F.nullif(F.regexp_extract("ZipCode", "[0-9]{5}", 0), F.lit("")), "city": plain("City"),
        "sex": plain("Sex"), "ethnicity": plain("Ethnicity"),
    }


def agreement(a: str, b: str) -> list[Column]:
    """One level for each name in ``COMPARED``: 0 for different, -1 where a side is missing."""
    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"{a}.{name}"), F.col(f"{b}.{name}")

    def same(name: str) -> Column:
        return F.equal_null(*both(name)) & F.col(f"{a}.{name}").isNotNull()

    def level(name: str, *conditions: Column) -> Column:
        known = reduce(Column.__and__, [side.isNotNull() for side in both(name)])
        steps = F.lit(0)
        for value, condition in enumerate(reversed(conditions), start=1):
            steps = F.when(condition, value).otherwise(steps)
        return F.when(known, steps).otherwise(-1)

    def close(name: str) -> Column:  # a swap of two letters is two edits
        return F.levenshtein(*both(name), 2) >= 0

    missing = [reduce(Column.__or__, [side.isNull() for side in both(name)]) for name in ("zip", "city")]
    place = F.when(same("zip"), 2).when(same("city"), 1).when(missing[0] & missing[1], -1).otherwise(0)
    levels = {
        "name": level("name", same("name"), close("name"), same("given") | same("surname")),
        "street": level("street", same("street"), close("street")),
        "born": level("born", same("born"), F.abs(F.datediff(*both("born"))) <= 366),
        "email": level("email", same("email")), "place": place,
        "sex": level("sex", same("sex")), "ethnicity": level("ethnicity", same("ethnicity")),
    }
    return [levels[name].cast("int").alias(name) for name in COMPARED]


def candidate_pairs(profiles: DataFrame, limit: int, root: str) -> DataFrame:
    """Pairs ``a < b`` of profiles that share a blocking key, each once."""
    bit = {name: 1 << i for i, name in enumerate(DETAILS)}
    # Hashing every detail with its own mask keeps keys of different kinds apart.
    values = [F.when(F.col("mask").bitwiseAND(bit[name]) != 0, F.col(name).cast("string")) for name in DETAILS]
    first = F.array_compact(F.array(*[
        F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), bit[x] | bit[y]) for x, y in BLOCKING_KEYS]))
    keyed = profiles.withColumn("mask", F.explode(first))
    found = []
    while True:
        keys = keyed.select("profile", "mask", F.xxhash64(
            "mask", *[F.coalesce(value, F.lit("")) for value in values]).alias("key"))
        shared = keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
        blocks = write_and_read(keys.join(shared, "key"), f"{root}/blocks-{len(found)}")
        small = blocks.where(F.col("holders") <= limit).select("key", "profile")
        found.append(small.withColumnRenamed("profile", "a").join(small.withColumnRenamed("profile", "b"), "key")
                     .where("a < b").select("a", "b"))
        large = blocks.where(F.col("holders") > limit)
        if large.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        wider = F.filter(F.array(*[F.col("mask").bitwiseOR(b) for b in bit.values()]), lambda mask: mask != F.col("mask"))
        keyed = profiles.join(large.select("profile", F.explode(wider).alias("mask")).distinct(), "profile")


def chance_levels(profiles: DataFrame, number: int) -> list[np.ndarray]:
    """How often profiles paired at random reach each level of each detail."""
    groups = number // PROFILES_PER_GROUP + 1
    # Profiles are named by a digest of their details, so their order is random.
    order = Window.partitionBy(F.pmod(F.xxhash64("profile"), F.lit(groups))).orderBy("profile")
    held = F.struct(*DETAILS)
    partners = F.array_compact(F.array(*[F.lead(held, step).over(order) for step in range(1, CHANCE_PAIRS + 1)]))
    levels = (profiles.select(held.alias("x"), partners.alias("partners")).select("x", F.explode("partners").alias("y"))
              .select(agreement("x", "y")))
    counted = levels.agg(*[F.count_if(F.col(name) == level).alias(f"{name}{level}")
                           for name, size in COMPARED.items() for level in range(size)]).first()
    shares = []
    for name, size in COMPARED.items():
        times = np.array([counted[f"{name}{level}"] for level in range(size)]) + 0.5
        shares.append(times / times.sum())
    return shares


def learn_matches(patterns: np.ndarray, pairs: np.ndarray, chance: list[np.ndarray], all_pairs: float) -> np.ndarray:
    """The probability that a pair of each pattern is one person.

    ``patterns`` holds levels, ``pairs`` how many pairs show each pattern. Pairs that were not
    compared count as different people.
    """
    by_chance = np.zeros(len(patterns))
    for i, share in enumerate(chance):
        by_chance += np.where(patterns[:, i] >= 0, np.log(share[patterns[:, i]]), 0)
    alike = [np.linspace(1, 9, len(share)) / np.linspace(1, 9, len(share)).sum() for share in chance]
    matches = max(pairs.sum() / 2, 1.0)
    for _ in range(500):
        of_match = sum(np.where(patterns[:, i] >= 0, np.log(share[patterns[:, i]]), 0) for i, share in enumerate(alike))
        odds = np.log(matches) - np.log(max(all_pairs - matches, 1.0)) + of_match - by_chance
        probability = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = probability * pairs
        for i, share in enumerate(alike):
            seen = np.array([weight[patterns[:, i] == level].sum() for level in range(len(share))]) + 0.01
            alike[i] = seen / seen.sum()
        before, matches = matches, max(weight.sum(), 1e-6)
        if abs(matches - before) <= 1e-9 * before:
            break
    return probability


def match_patient_records(patients: DataFrame, limit: int = 100) -> DataFrame:
    """Pairs of registrations that are more likely than not one person, with that probability.

    ``PatientId`` and ``UpdatedAt`` name a registration and play no part in matching. The lower
    ``PatientId`` comes first, then the earlier ``UpdatedAt``.
    """
    spark = patients.sparkSession
    root = fresh_output_dir(spark, "record-matching")
    columns = details(patients)
    cleaned = patients.select(F.struct("PatientId", "UpdatedAt").alias("record"), *[
        column.alias(name) for name, column in columns.items()]).distinct()
    records = write_and_read(cleaned.withColumn("profile", F.md5(F.to_json(F.struct(*DETAILS)).cast("binary"))), f"{root}/records")
    profiles = write_and_read(records.groupBy("profile", *DETAILS).agg(F.count("*").alias("n")), f"{root}/profiles")
    number, registrations = profiles.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    one = profiles.select(F.col("profile").alias("a"), F.struct("n", *DETAILS).alias("x"))
    other = profiles.select(F.col("profile").alias("b"), F.struct("n", *DETAILS).alias("y"))
    copies = one.where("x.n > 1").select("a", F.col("a").alias("b"), "x", F.col("x").alias("y"))
    compared = candidate_pairs(profiles, limit, root).join(one, "a").join(other, "b").unionByName(copies)
    pairs = F.when(F.col("a") == F.col("b"), F.col("x.n") * (F.col("x.n") - 1) / 2).otherwise(F.col("x.n") * F.col("y.n"))
    levels = write_and_read(compared.select("a", "b", pairs.cast("double").alias("pairs"), *agreement("x", "y")), f"{root}/levels")

    counted = levels.groupBy(*COMPARED).agg(F.sum("pairs").alias("pairs")).collect()
    patterns = np.array([row[:-1] for row in counted], dtype=np.int64).reshape(-1, len(COMPARED))
    probability = learn_matches(patterns, np.array([row["pairs"] for row in counted]), chance_levels(profiles, number),
                                registrations * (registrations - 1) / 2) if counted else np.empty(0)
    likely = spark.createDataFrame(
        [(*pattern, p) for pattern, p in zip(patterns.tolist(), probability.tolist(), strict=True) if p >= 0.5],
        ", ".join([*(f"{name} int" for name in COMPARED), "MatchProbability double"]))

    members = records.select("profile", "record")
    first, second = F.least("r", "s"), F.greatest("r", "s")
    return (levels.join(F.broadcast(likely), [*COMPARED]).select("a", "b", "MatchProbability")
            .join(members.toDF("a", "r"), "a").join(members.toDF("b", "s"), "b")
            .where((F.col("a") != F.col("b")) | (F.col("r") < F.col("s")))
            .select(first["PatientId"].alias("PatientId"), first["UpdatedAt"].alias("UpdatedAt"),
                    second["PatientId"].alias("OtherPatientId"), second["UpdatedAt"].alias("OtherUpdatedAt"),
                    "MatchProbability"))
