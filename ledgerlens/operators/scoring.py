"""Validation of scoring requests and scoring with a logistic model.

The model is the single active version of the coefficient table: ten numbers.
It is checked and read once on the driver, and scoring becomes a narrow
projection with the weights as literals, so scoring a table needs no join and
no shuffle.  Request bodies are parsed once into VARIANT, which tells an absent
field from an explicit null and keeps the JSON type of every value.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.schemas import FLAG_INPUTS, MODEL_INPUTS, MODEL_TERMS, NUMERIC_INPUTS


class ModelError(RuntimeError):
    """No complete, unambiguous active model exists."""


def active_model_rows(coefficients: DataFrame) -> DataFrame:
    """Rows of the single active version; raises ``ModelError`` when there is none.

    The check runs before any scoring job starts and reads one row of term
    counts per active version, however many rows are active."""
    active = coefficients.filter(F.col("status") == "active").select("model_version", "term", "weight")
    rows = active.groupBy("model_version").agg(
        *[F.count_if(F.col("term") == t).alias(t) for t in MODEL_TERMS]).collect()
    versions = sorted(r["model_version"] for r in rows)
    if len(versions) != 1:
        raise ModelError(f"expected exactly one active model version, found {len(versions)}"
                         + (f": {versions}" if versions else ""))
    missing = [t for t in MODEL_TERMS if rows[0][t] == 0]
    repeated = [t for t in MODEL_TERMS if rows[0][t] > 1]
    if missing or repeated:
        raise ModelError(f"active model {versions[0]} is incomplete: missing terms {missing}, "
                         f"repeated terms {repeated}")
    return active.filter(F.col("model_version") == versions[0])


def active_model(coefficients: DataFrame) -> dict:
    """Weights of the active model by term, after the checks of ``active_model_rows``."""
    rows = active_model_rows(coefficients).filter(F.col("term").isin(*MODEL_TERMS)).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    weights["_version"] = rows[0]["model_version"]
    return weights


def linear_score(weights: dict, inputs=MODEL_INPUTS) -> Column:
    """z = intercept + sum of weight x input, summed in input order."""
    z = F.lit(float(weights["intercept"]))
    for name in inputs:
        z = z + F.lit(float(weights[name])) * F.col(name).cast("double")
    return z


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def round4_half_even(p: Column) -> Column:
    """p to four decimals, exact halves to the even digit."""
    return F.rint(p * F.lit(10000.0)) / F.lit(10000.0)


def score_keyed(features: DataFrame, weights: dict, keep=("customer_id",)) -> DataFrame:
    """Probability to four decimals; class 1 when z > 0, decided before rounding."""
    z = linear_score(weights)
    return features.select(*keep, round4_half_even(probability(z)).alias("probability"),
                           (z > 0).cast("int").alias("prediction"))


def score_plain(features: DataFrame, weights: dict, keep=()) -> DataFrame:
    """Unrounded probability; class 1 when the probability is at least 0.5."""
    p = probability(linear_score(weights))
    return (features.select(*keep, p.alias("probability"))
            .withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))


def score_both_rules(features: DataFrame, weights: dict, variant_col: str = "variant", keep=()) -> DataFrame:
    """Unrounded probability and the class under each row's variant rule."""
    z = linear_score(weights)
    return (features.select(*keep, variant_col, z.alias("_z"))
            .withColumn("probability", probability(F.col("_z")))
            .withColumn("prediction", F.when(F.col(variant_col) == "keyed", (F.col("_z") > 0).cast("int"))
                        .otherwise((F.col("probability") >= 0.5).cast("int")))
            .drop("_z"))


# Request validation ---------------------------------------------------------

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FRACTION_TYPES = ("FLOAT", "DOUBLE")
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, *_FRACTION_TYPES) | t.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def _number_field(name: str):
    """(value, failure) of a required number: JSON number or numeric string, finite."""
    present, t, as_num, as_text = (F.col(f"_p_{name}"), F.col(f"_t_{name}"),
                                   F.col(f"_d_{name}"), F.col(f"_s_{name}"))
    value = (F.when(_is_number_type(t), as_num)
             .when((t == "STRING") & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double")))
    failure = (F.when(~present, F.lit(f"missing:{name}"))
               .when(~_finite(value), F.lit(f"invalid:{name}")))
    return value, failure


def _flag_field(name: str):
    """(value, failure) of a flag: absent is 0; integral number, boolean or integer string."""
    present, t, as_num, as_text = (F.col(f"_p_{name}"), F.col(f"_t_{name}"),
                                   F.col(f"_d_{name}"), F.col(f"_s_{name}"))
    integral = _finite(as_num) & (as_num == F.floor(as_num))
    value = (F.when(~present, F.lit(0))
             .when(t == "BOOLEAN", F.when(as_text == "true", 1).when(as_text == "false", 0))
             .when(t.isin(*_INTEGER_TYPES) | (t.isin(*_FRACTION_TYPES) | t.startswith("DECIMAL")) & integral,
                   as_num.try_cast("int"))
             .when((t == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast("double").try_cast("int")))
    failure = F.when(value.isNull(), F.lit(f"invalid:{name}"))
    return value, failure


def spread_for_parsing(requests: DataFrame) -> DataFrame:
    """Requests dealt evenly over the cluster; parsing JSON is CPU-bound, the
    shuffle of request rows is cheap next to it."""
    return requests.repartition("request_id")


def parsed_bodies(requests: DataFrame, keep=()) -> DataFrame:
    """request_id, variant, the columns in ``keep`` and ``_v``: the body as VARIANT, null unless it is one JSON object.

    Of a name that repeats within an object, the last value counts.  Spark has a
    session setting for that and reads it when the query runs, so it stays set."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  The body's own hash behind it shows that the body ended there:
    # no body can hold its own hash, so none can close the list before it.
    listed = requests.select(
        "request_id", "variant", *keep, F.sha2("body", 256).alias("_h"),
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), F.sha2("body", 256), F.lit('"]'))).alias("_l"))
    alone = (F.try_variant_get("_l", "$[1]", "string") == F.col("_h")) & F.try_variant_get("_l", "$[2]", "variant").isNull()
    values = listed.select("request_id", "variant", *keep, F.when(alone, F.try_variant_get("_l", "$[0]", "variant")).alias("_v"))
    return values.withColumn("_v", F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.col("_v")))


def validate_requests(requests: DataFrame, keep=()) -> DataFrame:
    """Every request with its typed model inputs or the reason it was rejected.

    The body must be one JSON object; fields are checked in model order after
    the customer id (keyed requests only) and the first failure names the
    reason: 'bad_json', 'missing:FIELD' or 'invalid:FIELD'.  Flags may be
    absent (0); unknown fields are ignored.  Columns named in ``keep`` are
    carried through unchanged after the inputs.

    The work is staged as successive projections: parse the body once, pull
    each field out once, read its JSON type and its value as double and as
    text once, then decide.  Each step stays small enough for generated code."""
    keep = list(keep)
    fields = ("customer_id",) + MODEL_INPUTS
    parsed = parsed_bodies(requests, keep)
    pulled = parsed.select(
        "request_id", "variant", *keep,
        F.col("_v").isNotNull().alias("_obj"),
        *[F.try_variant_get("_v", f"$.{f}", "variant").alias(f"_f_{f}") for f in fields])
    typed = pulled.select(
        "request_id", "variant", *keep, "_obj",
        *[c for f in fields for c in (
            F.col(f"_f_{f}").isNotNull().alias(f"_p_{f}"),
            F.schema_of_variant(F.col(f"_f_{f}")).alias(f"_t_{f}"),
            F.try_variant_get(F.col(f"_f_{f}"), "$", "double").alias(f"_d_{f}"),
            F.try_variant_get(F.col(f"_f_{f}"), "$", "string").alias(f"_s_{f}"))])
    keyed = F.col("variant") == "keyed"
    cid_fail = (F.when(~keyed, F.lit(None))
                .when(~F.col("_p_customer_id"), F.lit("missing:customer_id"))
                .when(~F.coalesce(F.col("_t_customer_id") == "STRING", F.lit(False)),
                      F.lit("invalid:customer_id")))
    checks = [F.when(~F.col("_obj"), F.lit("bad_json")), cid_fail]
    values = {}
    for name in NUMERIC_INPUTS:
        values[name], fail = _number_field(name)
        checks.append(fail)
    for name in FLAG_INPUTS:
        values[name], fail = _flag_field(name)
        checks.append(fail)
    staged = typed.select(
        "request_id", "variant", *keep, F.coalesce(*checks).alias("reason"),
        F.when(keyed, F.col("_s_customer_id")).alias("_cid"),
        *[values[n].alias(f"_{n}") for n in MODEL_INPUTS])
    ok = F.col("reason").isNull()
    return staged.select(
        "request_id", "variant", ok.alias("valid"), "reason",
        F.when(ok, F.col("_cid")).alias("customer_id"),
        *[F.when(ok, F.col(f"_{n}")).cast("double" if n in NUMERIC_INPUTS else "int").alias(n)
          for n in MODEL_INPUTS],
        *keep)


# DuckDB statements of validation and scoring, over views ``score_requests``
# and ``model_coefficients``.  DuckDB reads a bare NaN token as valid JSON, so
# the statement rejects such bodies explicitly.
def _sql_pull(f):
    return (f"json_extract(jb, '$.{f}') AS j_{f}, json_extract_string(jb, '$.{f}') AS s_{f}, "
            f"json_type(json_extract(jb, '$.{f}')) AS t_{f}")


def _sql_number(f):
    value = (f"CASE WHEN t_{f} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_{f} AS DOUBLE) "
             f"WHEN t_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '{DECIMAL_TEXT[1:-1]}') THEN TRY_CAST(s_{f} AS DOUBLE) END")
    fail = (f"CASE WHEN j_{f} IS NULL THEN 'missing:{f}' WHEN ({value}) IS NULL OR isnan({value}) "
            f"OR isinf({value}) THEN 'invalid:{f}' END")
    return value, fail


def _sql_flag(f):
    d = f"TRY_CAST(s_{f} AS DOUBLE)"
    value = (f"CASE WHEN j_{f} IS NULL THEN 0 "
             f"WHEN t_{f} = 'BOOLEAN' THEN CASE WHEN s_{f} = 'true' THEN 1 ELSE 0 END "
             f"WHEN t_{f} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_{f} AS INTEGER) "
             f"WHEN t_{f} = 'DOUBLE' AND NOT isinf({d}) AND {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) "
             f"WHEN t_{f} = 'VARCHAR' AND regexp_full_match(s_{f}, '{INTEGER_TEXT[1:-1]}') THEN TRY_CAST({d} AS INTEGER) END")
    fail = f"CASE WHEN ({value}) IS NULL THEN 'invalid:{f}' END"
    return value, fail


def _sql_validation():
    fields = ("customer_id",) + MODEL_INPUTS
    values, fails = {}, []
    for f in NUMERIC_INPUTS:
        values[f], fail = _sql_number(f)
        fails.append(fail)
    for f in FLAG_INPUTS:
        values[f], fail = _sql_flag(f)
        fails.append(fail)
    cid_fail = ("CASE WHEN variant <> 'keyed' THEN NULL WHEN j_customer_id IS NULL THEN 'missing:customer_id' "
                "WHEN t_customer_id <> 'VARCHAR' THEN 'invalid:customer_id' END")
    reason = "coalesce(CASE WHEN NOT is_obj THEN 'bad_json' END, " + cid_fail + ", " + ", ".join(fails) + ")"
    inputs = ", ".join(
        f"CASE WHEN reason IS NULL THEN CAST({values[n]} AS {'DOUBLE' if n in NUMERIC_INPUTS else 'INTEGER'}) END AS {n}"
        for n in MODEL_INPUTS)
    return f"""
WITH r AS (
  SELECT request_id, variant, received_at,
         CASE WHEN json_valid(body) AND NOT regexp_matches(body, '[:,\\[]\\s*-?NaN') THEN body END AS jb
  FROM score_requests),
o AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS is_obj FROM r),
f AS (SELECT request_id, variant, received_at, is_obj, {", ".join(_sql_pull(x) for x in fields)} FROM o),
w AS (SELECT *, {reason} AS reason FROM f)
SELECT request_id, variant, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL AND variant = 'keyed' THEN s_customer_id END AS customer_id,
       {inputs}
FROM w
"""


VALIDATE_SCORE_REQUESTS_SQL = _sql_validation()


def sql_weight(term):
    return f"(SELECT weight FROM model_coefficients WHERE status = 'active' AND term = '{term}')"


SQL_LINEAR_SCORE = sql_weight("intercept") + "".join(
    f" + {sql_weight(n)} * CAST({n} AS DOUBLE)" for n in MODEL_INPUTS)

SCORE_REQUESTS_KEYED_SQL = f"""
WITH v AS ({VALIDATE_SCORE_REQUESTS_SQL}), z AS (SELECT request_id, customer_id, {SQL_LINEAR_SCORE} AS z FROM v
  WHERE valid AND variant = 'keyed')
SELECT request_id, customer_id, round_even((1.0 / (1.0 + exp(-z))) * 10000.0, 0) / 10000.0 AS probability,
       CAST(z > 0 AS INTEGER) AS prediction
FROM z
"""

SCORE_REQUESTS_PLAIN_SQL = f"""
WITH v AS ({VALIDATE_SCORE_REQUESTS_SQL}), z AS (SELECT request_id, {SQL_LINEAR_SCORE} AS z FROM v
  WHERE valid AND variant = 'plain')
SELECT request_id, 1.0 / (1.0 + exp(-z)) AS probability, CAST(1.0 / (1.0 + exp(-z)) >= 0.5 AS INTEGER) AS prediction
FROM z
"""

ACTIVE_MODEL_LOAD_SQL = """
SELECT model_version, term, weight FROM model_coefficients WHERE status = 'active'
"""
