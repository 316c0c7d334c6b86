"""Passenger survival: profiling, imputation, derived features and the
exploratory tables behind the survival charts.

Labelled passengers (survived not null) train models; unlabelled ones are
scored. Imputation follows fixed, documented rules: the commonest port, the
mean fare of the (port, class, sex) group, a deck from class, port and fare
bands, and ages from a fixed (title, class) table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.names import extract_title, normalise_title, prefix
from quarry.operators import encode, impute, profile, split, stats
from quarry.sources.delimited import load_delimited
from quarry.sources.tables import SCHEMAS, read_table

# Deck rules for passengers without a cabin: (class, port) -> fare bands
# closed below and open above, each (upper bound, deck), then the deck for
# higher fares. A port of None covers any port not listed for that class.
DECK_RULES = [
    ({"pclass": 1, "embarked": "S"}, [(35.5, "T"), (46.43, "E"), (47.27, "A"), (47.70, "D"), (78.67, "B")], "C"),
    ({"pclass": 1, "embarked": "C"}, [(35.20, "A"), (75.73, "D"), (99.07, "E"), (106.25, "C")], "B"),
    ({"pclass": 1, "embarked": "Q"}, [], "C"),
    ({"pclass": 2, "embarked": "S"}, [(11.33, "E"), (13, "D")], "F"),
    ({"pclass": 2, "embarked": "C"}, [], "D"),
    ({"pclass": 2, "embarked": "Q"}, [], "E"),
    ({"pclass": 3, "embarked": "S"}, [(7.60, "F"), (11, "E")], "G"),
    ({"pclass": 3, "embarked": None}, [], "F"),
]

# Ages for passengers without one, by (title, class).
AGE_TABLE = [
    ("Master", 1, 11.0), ("Master", 2, 3.0), ("Master", 3, 9.0),
    ("Miss", 1, 36.0), ("Miss", 2, 28.5), ("Miss", 3, 23.0),
    ("Mr", 1, 50.0), ("Mr", 2, 38.0), ("Mr", 3, 33.0),
    ("Mrs", 1, 53.25), ("Mrs", 2, 40.5), ("Mrs", 3, 39.0),
    ("Rare", 1, 53.0), ("Rare", 2, 53.25),
]

# Right-closed age bands: <=15, (15,25], (25,35], (35,45], (45,55], >55.
AGE_EDGES = [15, 25, 35, 45, 55]


def labelled() -> F.Column:
    return F.col("survived").isNotNull()


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def load_passenger_files(spark: SparkSession, train: str, test: str, out: str) -> DataFrame:
    """One typed table, written under ``out``, of the comma-separated files with
    labelled ('train') and unlabelled ('test') passengers. Records that can't be
    read are set aside in the same folder."""
    return load_delimited(spark, {"train": train, "test": test}, SCHEMAS["passengers"], "passenger_id", out)[0]


# ---------------------------------------------------------------- feature steps

def fill_port_fare(df: DataFrame) -> DataFrame:
    """Missing port: the commonest port. Missing fare: mean fare of the
    passenger's (filled port, class, sex) group, else the overall mean."""
    return impute.impute_group_mean(impute.impute_mode(df, "embarked"), "fare",
                                    ["embarked", "pclass", "sex"])


def with_title(df: DataFrame) -> DataFrame:
    return (df.withColumn("raw_title", extract_title(F.col("name")))
              .withColumn("title", normalise_title(F.col("raw_title"))))


def known_deck(cabin: F.Column) -> F.Column:
    return F.coalesce(prefix(cabin, 1), F.lit("M"))


def with_deck(df: DataFrame) -> DataFrame:
    """Deck from the cabin's first letter, 'M' when unknown; an 'M' deck is
    filled from the class, port and fare rules, or stays 'M'."""
    rule = impute.band_rule_expr({"pclass": F.col("pclass"), "embarked": F.col("embarked")},
                                 F.col("fare"), DECK_RULES)
    known = known_deck(F.col("cabin"))
    unknown = known == "M"
    return (df.withColumn("deck", F.when(unknown, F.coalesce(rule, F.lit("M"))).otherwise(known))
              .withColumn("deck_source", F.when(~unknown, F.lit("cabin"))
                          .when(rule.isNotNull(), F.lit("rule")).otherwise(F.lit("none"))))


def with_age_fill(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    lookup = spark.createDataFrame(AGE_TABLE, "title string, pclass int, value double")
    return impute.impute_by_lookup(df, "age", lookup, ["title", "pclass"], flag="age_filled")


def age_band(age: F.Column) -> F.Column:
    expr = None
    for i, edge in enumerate(AGE_EDGES):
        expr = F.when(age <= edge, F.lit(i)) if expr is None else expr.when(age <= edge, F.lit(i))
    return expr.otherwise(F.lit(len(AGE_EDGES)))


def with_family(df: DataFrame) -> DataFrame:
    total = F.col("sibsp") + F.col("parch") + 1

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return (df.withColumn("total_family", total.cast("int"))
              .withColumn("single", flag(F.col("total_family") == 1))
              .withColumn("small", flag(F.col("total_family").between(2, 4)))
              .withColumn("medium", flag(F.col("total_family").between(5, 7)))
              .withColumn("large", flag(F.col("total_family") > 7))
              .withColumn("is_married", flag(F.col("title") == "Mrs"))
              .withColumn("age_band", F.when(F.col("age").isNotNull(), age_band(F.col("age")))))


def prepared(df: DataFrame) -> DataFrame:
    """Every imputation and derived feature, in dependency order."""
    return with_family(with_age_fill(with_deck(with_title(fill_port_fare(df)))))


# ---------------------------------------------------------------- profile queries

def passenger_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(passengers(spark, data_dir), only_missing=True)


def passenger_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequencies(passengers(spark, data_dir), "embarked")


def fare_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).where(F.col("embarked").isNotNull())
    return df.groupBy("embarked", "pclass", "sex").agg(
        F.count(F.lit(1)).alias("n"), F.count("fare").alias("n_fare"), F.avg("fare").alias("mean_fare"))


def passenger_fill_port_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_port_fare(passengers(spark, data_dir)).select("passenger_id", "embarked", "fare")


def passenger_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_deck(fill_port_fare(passengers(spark, data_dir)))
    return df.select("passenger_id", "deck", F.col("deck_source").alias("source"))


def passenger_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_title(passengers(spark, data_dir)).select("passenger_id", "raw_title", "title")


def passenger_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_title(passengers(spark, data_dir)).where(F.col("title").isNotNull())
    return stats.group_describe(df, ["title", "pclass"], "age")


def passenger_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_age_fill(with_title(passengers(spark, data_dir)))
    return df.select("passenger_id", "age", F.col("age_filled").alias("filled"))


def deck_fare_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_port_fare(passengers(spark, data_dir)).where(F.col("cabin").isNotNull())
    means = (df.withColumn("deck", known_deck(F.col("cabin")))
               .groupBy("pclass", "embarked", "deck")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("fare").alias("mean_fare")))
    rank = Window.partitionBy("pclass", "embarked").orderBy("mean_fare", "deck")
    return means.withColumn("rank", F.row_number().over(rank))


def deck_class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).withColumn("deck", known_deck(F.col("cabin")))
    shares = profile.group_share(df, "deck", "pclass", [1, 2, 3])
    return shares.select("deck", F.col("1").alias("class_1"), F.col("2").alias("class_2"),
                         F.col("3").alias("class_3"))


def title_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every (sex, title) pair of seen values, zeros included.
    Values stay data: the sexes seen (a short list) are laid out for every
    title, and pairs without passengers count 0."""
    df = with_title(passengers(spark, data_dir)).where(F.col("title").isNotNull())
    sexes = encode.categories(df, "sex")
    pairs = df.groupBy("sex", "title").agg(F.count(F.lit(1)).alias("n"))
    every = pairs.select("title").distinct().select(F.explode(F.array(*map(F.lit, sexes)).cast("array<string>")).alias("sex"), "title")
    return every.join(pairs, ["sex", "title"], "left").select("sex", "title", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_family(with_age_fill(with_title(passengers(spark, data_dir))))
    return df.select("passenger_id", "total_family", "single", "small", "medium", "large",
                     "is_married", "age_band")


def passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_port_fare(passengers(spark, data_dir)).where(labelled())
    views = [["sex", "survived"], ["pclass", "survived"], ["embarked"], ["embarked", "sex"],
             ["embarked", "survived"], ["embarked", "pclass"]]
    return profile.group_counts(df, views)


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_port_fare(passengers(spark, data_dir)).where(labelled())
    return stats.target_rates(df, "survived", [["pclass"], ["pclass", "sex"],
                                               ["pclass", "sex", "embarked"]])


def survival_rate_ci(spark: SparkSession, data_dir: str, n_boot: int = 2000, seed: int = 42) -> DataFrame:
    df = passengers(spark, data_dir).where(labelled())
    return stats.rate_bootstrap(df, ["pclass", "sex"], "survived", n_boot=n_boot, seed=seed)


def fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).where(labelled())
    return stats.box_stats(df, ["pclass", "survived"], "fare")


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir).where(labelled())
    return stats.group_density(df, ["pclass", "survived"], "age")


def passenger_fare_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quartiles(passengers(spark, data_dir), ["pclass"], "fare")


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_title(with_deck(fill_port_fare(passengers(spark, data_dir))))
    cols = ["pclass", "sex", "embarked", "deck", "title"]
    df = df.select("passenger_id", *cols).cache()
    out = df.select("passenger_id", *[encode.one_hot(F.col(c), encode.categories(df, c)).alias(f"{c}_hot")
                                      for c in cols])
    return out


def passenger_holdout_split(spark: SparkSession, data_dir: str, test_size: float = 0.2,
                            seed: int = 100) -> DataFrame:
    df = passengers(spark, data_dir).where(labelled()).select("passenger_id")
    return split.random_split(df, "passenger_id", test_size, seed)


def passenger_stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    df = passengers(spark, data_dir).where(labelled()).select("passenger_id", "survived")
    return split.kfold(df, "passenger_id", k, by=["survived"])


def passenger_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_age_fill(with_title(fill_port_fare(passengers(spark, data_dir))))
    cols = ["age", "fare", "sibsp", "parch"]
    out = encode.standardize(df.where(labelled()), df, cols)
    return out.select("passenger_id", *[f"z_{c}" for c in cols])


# ---------------------------------------------------------------- expected-result SQL

_FILLED_CTE = """
port_mode AS (
  SELECT embarked FROM passengers WHERE embarked IS NOT NULL
  GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
),
ported AS (
  SELECT * REPLACE (coalesce(embarked, (SELECT embarked FROM port_mode)) AS embarked) FROM passengers
),
fare_groups AS (SELECT embarked, pclass, sex, avg(fare) AS mf FROM ported GROUP BY ALL),
filled AS (
  SELECT p.* REPLACE (coalesce(p.fare, g.mf, (SELECT avg(fare) FROM passengers)) AS fare)
  FROM ported p LEFT JOIN fare_groups g
    ON p.embarked IS NOT DISTINCT FROM g.embarked AND p.pclass IS NOT DISTINCT FROM g.pclass
   AND p.sex IS NOT DISTINCT FROM g.sex
)"""

_TITLE_EXPR = """CASE
    WHEN raw_title IN ('Capt','Col','Countess','Don','Dona','Dr','Jonkheer','Major','Rev','Sir') THEN 'Rare'
    WHEN raw_title IN ('Lady','Ms') THEN 'Mrs'
    WHEN raw_title IN ('Mlle','Mme') THEN 'Miss'
    ELSE raw_title END"""

_TITLED_CTE = f"""
raw_titled AS (
  SELECT *, nullif(regexp_extract(trim(name), '([A-Za-z]+)\\.', 1), '') AS raw_title FROM passengers
),
titled AS (SELECT *, {_TITLE_EXPR} AS title FROM raw_titled)"""

_AGE_VALUES = ", ".join(f"('{t}', {c}, {a})" for t, c, a in AGE_TABLE)

_AGED_CTE = f"""{_TITLED_CTE},
age_table(t, c, a) AS (VALUES {_AGE_VALUES}),
aged AS (
  SELECT p.* REPLACE (coalesce(p.age, CAST(l.a AS DOUBLE)) AS age),
         (p.age IS NULL AND l.a IS NOT NULL) AS filled
  FROM titled p LEFT JOIN age_table l ON p.title = l.t AND p.pclass = l.c
)"""

_DECK_RULE_SQL = """CASE
    WHEN pclass = 1 AND embarked = 'S' THEN CASE WHEN fare < 35.5 THEN 'T' WHEN fare < 46.43 THEN 'E'
         WHEN fare < 47.27 THEN 'A' WHEN fare < 47.70 THEN 'D' WHEN fare < 78.67 THEN 'B' ELSE 'C' END
    WHEN pclass = 1 AND embarked = 'C' THEN CASE WHEN fare < 35.20 THEN 'A' WHEN fare < 75.73 THEN 'D'
         WHEN fare < 99.07 THEN 'E' WHEN fare < 106.25 THEN 'C' ELSE 'B' END
    WHEN pclass = 1 AND embarked = 'Q' THEN 'C'
    WHEN pclass = 2 AND embarked = 'S' THEN CASE WHEN fare < 11.33 THEN 'E' WHEN fare < 13 THEN 'D' ELSE 'F' END
    WHEN pclass = 2 AND embarked = 'C' THEN 'D'
    WHEN pclass = 2 AND embarked = 'Q' THEN 'E'
    WHEN pclass = 3 AND embarked = 'S' THEN CASE WHEN fare < 7.60 THEN 'F' WHEN fare < 11 THEN 'E' ELSE 'G' END
    WHEN pclass = 3 THEN 'F'
  END"""

MISSING_PROFILE_SQL = "SELECT column_name, missing FROM (UNPIVOT (SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS {f.name}" for f in SCHEMAS["passengers"].fields
) + " FROM passengers) ON COLUMNS(*) INTO NAME column_name VALUE missing) WHERE missing > 0"

PORT_COUNTS_SQL = "SELECT embarked, count(*) AS n FROM passengers GROUP BY embarked"

FARE_GROUP_MEANS_SQL = """SELECT embarked, pclass, sex, count(*) AS n, count(fare) AS n_fare, avg(fare) AS mean_fare
FROM passengers WHERE embarked IS NOT NULL GROUP BY ALL"""

FILL_PORT_FARE_SQL = f"WITH {_FILLED_CTE}\nSELECT passenger_id, embarked, fare FROM filled"

DECK_SQL = f"""WITH {_FILLED_CTE},
ruled AS (SELECT *, {_DECK_RULE_SQL} AS rule, coalesce(substr(cabin, 1, 1), 'M') AS known FROM filled)
SELECT passenger_id,
  CASE WHEN known <> 'M' THEN known ELSE coalesce(rule, 'M') END AS deck,
  CASE WHEN known <> 'M' THEN 'cabin' WHEN rule IS NOT NULL THEN 'rule' ELSE 'none' END AS source
FROM ruled"""

TITLE_SQL = f"WITH {_TITLED_CTE}\nSELECT passenger_id, raw_title, title FROM titled"

AGE_STATS_SQL = f"""WITH {_TITLED_CTE}
SELECT title, pclass, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
  quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3,
  max(age) AS max
FROM titled WHERE title IS NOT NULL AND age IS NOT NULL GROUP BY title, pclass"""

AGE_FILL_SQL = f"WITH {_AGED_CTE}\nSELECT passenger_id, age, filled FROM aged"

DECK_FARE_RANKING_SQL = f"""WITH {_FILLED_CTE},
means AS (
  SELECT pclass, embarked, substr(cabin, 1, 1) AS deck, count(*) AS n, avg(fare) AS mean_fare
  FROM filled WHERE cabin IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY pclass, embarked ORDER BY mean_fare, deck) AS INTEGER) AS rank
FROM means"""

DECK_CLASS_SHARE_SQL = """WITH d AS (SELECT coalesce(substr(cabin, 1, 1), 'M') AS deck, pclass FROM passengers)
SELECT deck,
  nullif(count(*) FILTER (WHERE pclass = 1), 0) / count(*) AS class_1,
  nullif(count(*) FILTER (WHERE pclass = 2), 0) / count(*) AS class_2,
  nullif(count(*) FILTER (WHERE pclass = 3), 0) / count(*) AS class_3
FROM d GROUP BY deck"""

TITLE_SEX_CROSSTAB_SQL = f"""WITH {_TITLED_CTE},
t AS (SELECT * FROM titled WHERE title IS NOT NULL),
pairs AS (SELECT s.sex, ti.title FROM (SELECT DISTINCT sex FROM t) s, (SELECT DISTINCT title FROM t) ti)
SELECT p.sex, p.title, count(t.passenger_id) AS n
FROM pairs p LEFT JOIN t ON p.sex = t.sex AND p.title = t.title
GROUP BY p.sex, p.title"""

FAMILY_FEATURES_SQL = f"""WITH {_AGED_CTE}
SELECT passenger_id, CAST(sibsp + parch + 1 AS INTEGER) AS total_family,
  CASE WHEN sibsp + parch + 1 = 1 THEN 1 ELSE 0 END AS single,
  CASE WHEN sibsp + parch + 1 BETWEEN 2 AND 4 THEN 1 ELSE 0 END AS small,
  CASE WHEN sibsp + parch + 1 BETWEEN 5 AND 7 THEN 1 ELSE 0 END AS medium,
  CASE WHEN sibsp + parch + 1 > 7 THEN 1 ELSE 0 END AS large,
  CASE WHEN title = 'Mrs' THEN 1 ELSE 0 END AS is_married,
  CASE WHEN age IS NULL THEN NULL WHEN age <= 15 THEN 0 WHEN age <= 25 THEN 1 WHEN age <= 35 THEN 2
       WHEN age <= 45 THEN 3 WHEN age <= 55 THEN 4 ELSE 5 END AS age_band
FROM aged"""

PASSENGER_COUNTS_SQL = f"""WITH {_FILLED_CTE},
l AS (SELECT * FROM filled WHERE survived IS NOT NULL)
SELECT 'sex,survived' AS view, sex AS a, CAST(survived AS VARCHAR) AS b, count(*) AS n FROM l GROUP BY 2, 3
UNION ALL SELECT 'pclass,survived', CAST(pclass AS VARCHAR), CAST(survived AS VARCHAR), count(*) FROM l GROUP BY 2, 3
UNION ALL SELECT 'embarked', embarked, NULL, count(*) FROM l GROUP BY 2
UNION ALL SELECT 'embarked,sex', embarked, sex, count(*) FROM l GROUP BY 2, 3
UNION ALL SELECT 'embarked,survived', embarked, CAST(survived AS VARCHAR), count(*) FROM l GROUP BY 2, 3
UNION ALL SELECT 'embarked,pclass', embarked, CAST(pclass AS VARCHAR), count(*) FROM l GROUP BY 2, 3"""

SURVIVAL_RATES_SQL = f"""WITH {_FILLED_CTE},
l AS (SELECT * FROM filled WHERE survived IS NOT NULL)
SELECT 1 AS level, pclass, NULL::VARCHAR AS sex, NULL::VARCHAR AS embarked, count(*) AS n, avg(survived) AS rate
FROM l GROUP BY pclass
UNION ALL SELECT 2, pclass, sex, NULL, count(*), avg(survived) FROM l GROUP BY pclass, sex
UNION ALL SELECT 3, pclass, sex, embarked, count(*), avg(survived) FROM l GROUP BY pclass, sex, embarked"""

FARE_BOX_STATS_SQL = """WITH v AS (SELECT pclass, survived, fare FROM passengers WHERE survived IS NOT NULL AND fare IS NOT NULL),
q AS (
  SELECT pclass, survived, count(*) AS n, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median,
         quantile_cont(fare, 0.75) AS q3
  FROM v GROUP BY ALL
)
SELECT q.pclass, q.survived, q.n, q.q1, q.median, q.q3,
  min(v.fare) FILTER (WHERE v.fare >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low,
  max(v.fare) FILTER (WHERE v.fare <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high,
  count(*) FILTER (WHERE v.fare < q.q1 - 1.5 * (q.q3 - q.q1) OR v.fare > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.pclass = v.pclass AND q.survived = v.survived
GROUP BY q.pclass, q.survived, q.n, q.q1, q.median, q.q3"""

AGE_DENSITY_SQL = """WITH v AS (SELECT pclass, survived, age FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL),
g AS (
  SELECT pclass, survived, count(*) AS n, stddev_samp(age) AS sd, min(age) AS lo, max(age) AS hi
  FROM v GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(age) > 0
),
grid AS (
  SELECT g.*, sd * power(n, -0.2) AS h, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 99 AS x
  FROM g, range(100) AS r(i)
)
SELECT grid.pclass, grid.survived, grid.i, grid.x,
  sum(exp(-0.5 * power((grid.x - v.age) / grid.h, 2)) / sqrt(2 * pi())) / (grid.n * grid.h) AS density
FROM grid JOIN v ON grid.pclass = v.pclass AND grid.survived = v.survived
GROUP BY grid.pclass, grid.survived, grid.i, grid.x, grid.n, grid.h"""

ONE_HOT_SQL = f"""WITH {_FILLED_CTE},
ruled AS (SELECT *, {_DECK_RULE_SQL} AS rule FROM filled),
decked AS (
  SELECT *, CASE WHEN coalesce(substr(cabin, 1, 1), 'M') <> 'M' THEN substr(cabin, 1, 1) ELSE coalesce(rule, 'M') END AS deck
  FROM ruled
),
rt AS (SELECT *, nullif(regexp_extract(trim(name), '([A-Za-z]+)\\.', 1), '') AS raw_title FROM decked),
t AS (SELECT *, {_TITLE_EXPR} AS title FROM rt),
cats AS (
  SELECT list(DISTINCT pclass ORDER BY pclass) FILTER (WHERE pclass IS NOT NULL) AS c_pclass,
         list(DISTINCT sex ORDER BY sex) FILTER (WHERE sex IS NOT NULL) AS c_sex,
         list(DISTINCT embarked ORDER BY embarked) FILTER (WHERE embarked IS NOT NULL) AS c_embarked,
         list(DISTINCT deck ORDER BY deck) FILTER (WHERE deck IS NOT NULL) AS c_deck,
         list(DISTINCT title ORDER BY title) FILTER (WHERE title IS NOT NULL) AS c_title
  FROM t
)
SELECT passenger_id,
  list_transform(c_pclass, lambda c: CASE WHEN c = pclass THEN 1 ELSE 0 END) AS pclass_hot,
  list_transform(c_sex, lambda c: CASE WHEN c = sex THEN 1 ELSE 0 END) AS sex_hot,
  list_transform(c_embarked, lambda c: CASE WHEN c = embarked THEN 1 ELSE 0 END) AS embarked_hot,
  list_transform(c_deck, lambda c: CASE WHEN c = deck THEN 1 ELSE 0 END) AS deck_hot,
  list_transform(c_title, lambda c: CASE WHEN c = title THEN 1 ELSE 0 END) AS title_hot
FROM t, cats"""

STRATIFIED_FOLDS_SQL = """WITH l AS (
  SELECT passenger_id, survived,
    row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS idx,
    count(*) OVER (PARTITION BY survived) AS m
  FROM passengers WHERE survived IS NOT NULL
)
SELECT passenger_id, survived, CAST(CASE
    WHEN idx < (m % 10) * (m // 10 + 1) THEN idx // (m // 10 + 1)
    ELSE (m % 10) + (idx - (m % 10) * (m // 10 + 1)) // (m // 10) END AS INTEGER) AS fold
FROM l"""

STANDARDIZE_SQL = f"""WITH {_FILLED_CTE},
{_AGED_CTE.strip().replace('FROM passengers', 'FROM filled', 1)},
s AS (
  SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(fare) AS mf, stddev_pop(fare) AS sf,
         avg(sibsp) AS ms, stddev_pop(sibsp) AS ss, avg(parch) AS mp, stddev_pop(parch) AS sp
  FROM aged WHERE survived IS NOT NULL
)
SELECT passenger_id,
  (age - ma) / CASE WHEN sa = 0 OR sa IS NULL THEN 1 ELSE sa END AS z_age,
  (fare - mf) / CASE WHEN sf = 0 OR sf IS NULL THEN 1 ELSE sf END AS z_fare,
  (sibsp - ms) / CASE WHEN ss = 0 OR ss IS NULL THEN 1 ELSE ss END AS z_sibsp,
  (parch - mp) / CASE WHEN sp = 0 OR sp IS NULL THEN 1 ELSE sp END AS z_parch
FROM aged, s"""
