"""Wards: who lay where on each day, from inpatient bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import as_of_literal
from wardline.operators.patients import located_stays


def ward_daily_census(bill: DataFrame, slip: DataFrame, as_of) -> DataFrame:
    """Admissions, departures, deaths, patients overnight and room charges per tenant, room and day.

    A stay costs two events, however long it is: its admission adds a patient and its departure takes one away. A
    running total over a room's days with events gives the patients between them, and only days that have something
    to report become rows. A patient counts on each day from the admission to the day before the departure, up to yesterday as
    seen from ``as_of``. Rooms without an id are one group.
    """
    today = F.to_date(as_of_literal(as_of))
    left = F.coalesce("discharge_date", "death_date")
    stays = located_stays(bill, slip).select(
        "tenant_id", "room_id", F.to_date("admitted_at").alias("came"), F.to_date(left).alias("went"),
        (F.col("is_death_case") == 1).alias("died"), F.coalesce("room_charges", F.lit(0)).alias("charges"))
    overnight = F.col("came").isNotNull() & (F.col("went").isNull() | (F.col("went") > F.col("came")))
    change = F.when(overnight, 1).otherwise(0)
    none = F.lit(0)
    events = stays.select("tenant_id", "room_id", F.explode(F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("admissions"), none.alias("departures"), none.alias("deaths"),
                 change.alias("change"), F.lit(0).cast("decimal(12,2)").alias("charges")),
        F.struct(F.col("went").alias("day"), none.alias("admissions"), F.lit(1).alias("departures"),
                 F.when(F.col("died"), 1).otherwise(0).alias("deaths"), (-change).alias("change"),
                 F.col("charges").cast("decimal(12,2)").alias("charges")))).alias("e")).select("tenant_id", "room_id", "e.*")
    room = Window.partitionBy("tenant_id", "room_id").orderBy("day")
    days = events.filter("day is not null").groupBy("tenant_id", "room_id", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("admissions", "departures", "deaths", "change")],
        F.sum("charges").cast("decimal(38,2)").alias("charges")).withColumns({
            "patients": F.sum("change").over(room), "until": F.coalesce(F.lead("day").over(room), F.greatest(today, F.date_add("day", 1)))})
    # The day itself and, while someone is there, each day up to the next event.
    last = F.when(F.col("patients") > 0, F.greatest("day", F.least(F.date_sub("until", 1), F.date_sub(today, 1)))).otherwise(F.col("day"))
    spread = days.withColumn("on", F.explode(F.sequence("day", last)))
    first = F.col("on") == F.col("day")
    return spread.select(
        "tenant_id", "room_id", F.col("on").alias("day"),
        *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("admissions", "departures", "deaths")],
        F.when(F.col("on") < today, F.col("patients")).otherwise(0).alias("patients"),
        F.when(first, F.col("charges")).otherwise(0).cast("decimal(38,2)").alias("room_charges"))


# One row per stay and day, the plain reading of the same figures.
WARD_DAILY_CENSUS_SQL = """
WITH s AS (SELECT tenant_id, slip_uuid, max(ROW(slip_id, admission_date, created_at)) AS s,
                  arg_max(admission_date, slip_id) AS admission_date, arg_max(created_at, slip_id) AS slip_created
           FROM (SELECT tenant_id, slip_uuid, slip_id, max(admission_date) AS admission_date,
                        arg_max(created_at, (admission_date, created_at)) AS created_at
                 FROM slip GROUP BY ALL) GROUP BY ALL),
b AS (SELECT DISTINCT * FROM bill WHERE upper(trim(bill_type)) = 'INDOOR'),
st AS (SELECT b.tenant_id, b.room_id, b.room_charges, b.is_death_case,
              CAST(coalesce(s.admission_date, s.slip_created, b.created_at) AS DATE) AS came,
              CAST(coalesce(b.discharge_date, b.death_date) AS DATE) AS went
       FROM b LEFT JOIN s ON s.tenant_id = b.tenant_id AND s.slip_uuid = b.slip_uuid),
d AS (SELECT tenant_id, room_id, came AS day, 1 AS a, 0 AS d, 0 AS x, 0 AS p, 0 AS c FROM st
      UNION ALL SELECT tenant_id, room_id, went, 0, 1, CASE WHEN is_death_case = 1 THEN 1 ELSE 0 END, 0, coalesce(room_charges, 0)
      FROM st WHERE went IS NOT NULL
      UNION ALL SELECT tenant_id, room_id,
                       CAST(unnest(range(came, least(coalesce(went, DATE '{today}'), DATE '{today}'), INTERVAL 1 DAY)) AS DATE),
                       0, 0, 0, 1, 0 FROM st)
SELECT tenant_id, room_id, day, sum(a) AS admissions, sum(d) AS departures, sum(x) AS deaths, sum(p) AS patients,
       sum(c) AS room_charges FROM d GROUP BY ALL
"""
