"""Which fields clients send in scoring requests, and of which type."""

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators import scoring


def json_type(value) -> "F.Column":
    """'string', 'number', 'boolean', 'null', 'object' or 'array'; null for a missing value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind.isNotNull(), "number"))


def request_schema_report(requests: DataFrame) -> DataFrame:
    """Per variant, top-level field and type: requests, their share of the variant's bodies, first and last arrival.

    Bodies that are not one JSON object are left out.  Every body is parsed once
    and unnested next to a mark that stands for the body itself, so that bodies
    without fields count in the variant's total too.  The rows are reduced before
    the shuffle, however many names clients make up."""
    bodies = scoring.parsed_bodies(scoring.spread_for_parsing(requests), keep=("received_at",))
    mark = F.when(F.col("_v").isNotNull(), F.parse_json(F.lit('{"body": 0}')))
    both = F.array(F.struct(F.lit(True).alias("is_body"), mark.alias("v")), F.struct(F.lit(False).alias("is_body"), F.col("_v").alias("v")))
    unnested = bodies.select("variant", "received_at", F.explode(both).alias("b")).select("variant", "received_at", "b.*")
    fields = unnested.lateralJoin(requests.sparkSession.tvf.variant_explode(F.col("v").outer()))
    seen = fields.groupBy("variant", "is_body", F.col("key").alias("field"), json_type("value").alias("type")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    totals = seen.filter("is_body").select("variant", F.col("requests").alias("_total"))
    return seen.filter("NOT is_body").join(totals, "variant").select(
        "variant", "field", "type", "requests", (F.col("requests") / F.col("_total")).alias("share"),
        "first_received", "last_received")


# DuckDB statement of the report, over a view ``score_requests``.
REQUEST_SCHEMA_REPORT_SQL = """
WITH b AS (SELECT variant, received_at, body FROM score_requests
           WHERE json_valid(body) AND NOT regexp_matches(body, '[:,\\[]\\s*-?NaN') AND json_type(body) = 'OBJECT'),
     f AS (SELECT variant, received_at, body, unnest(json_keys(body)) AS field FROM b),
     t AS (SELECT *, CASE json_type(json_extract(body, '$."' || field || '"')) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type FROM f)
SELECT variant, field, type, count(*) AS requests,
       count(*) / CAST((SELECT count(*) FROM b WHERE b.variant = t.variant) AS DOUBLE) AS share,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM t GROUP BY variant, field, type
"""
