"""Customer filters, customer-place joins, paging and the customer overview.

Labels such as plan names and device statuses compare without regard to case
or trailing spaces; ids match exactly.  The geography table has a fixed,
small size, so it is broadcast after a row-count check; every other join is
left to adaptive execution, which broadcasts at run time only what turns out
small and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalis.functions.expressions import label
from vitalis.operators.ordering import join_small
from vitalis.operators.selection import page
from vitalis.plans.common import distinct_customers, distinct_records


def premium_customers(customers: DataFrame) -> DataFrame:
    """Premium customers older than 30 whose location is known."""
    return (distinct_customers(customers, ("user_id", "age", "gender", "occupation", "subscription_type",
                                           "location_id"))
            .filter((F.col("age") > 30) & (label("subscription_type") == "premium")
                    & F.col("location_id").isNotNull()))


PREMIUM_CUSTOMERS_SQL = """
SELECT DISTINCT user_id, age, gender, occupation, subscription_type, location_id FROM customers
WHERE age > 30 AND lower(rtrim(subscription_type)) = 'premium' AND location_id IS NOT NULL
"""


def age_band_or_engineers(customers: DataFrame, low: int = 25, high: int = 40, word: str = "engineer") -> DataFrame:
    """Customers aged ``low``..``high`` or whose occupation mentions ``word``, by age."""
    return (distinct_customers(customers, ("user_id", "age", "occupation", "subscription_type"))
            .filter(F.col("age").between(low, high) | F.col("occupation").ilike(f"%{word}%"))
            .orderBy(F.col("age").asc_nulls_first(), "user_id"))


AGE_BAND_OR_ENGINEERS_SQL = """
SELECT DISTINCT user_id, age, occupation, subscription_type FROM customers
WHERE age BETWEEN 25 AND 40 OR occupation ILIKE '%engineer%'
"""


def paid_adults_in_locations(customers: DataFrame, locations=(1, 2, 3), unpaid=("basic", "free"),
                             adult_age: int = 18) -> DataFrame:
    """Adults in the given locations whose plan is not an unpaid one, by plan."""
    return (distinct_customers(customers, ("user_id", "age", "subscription_type", "location_id"))
            .filter(F.col("location_id").isin(list(locations)) & (F.col("age") >= adult_age)
                    & ~label("subscription_type").isin(list(unpaid)))
            .orderBy("subscription_type", "user_id"))


PAID_ADULTS_IN_LOCATIONS_SQL = """
SELECT DISTINCT user_id, age, subscription_type, location_id FROM customers
WHERE location_id IN (1, 2, 3) AND age >= 18 AND lower(rtrim(subscription_type)) NOT IN ('basic', 'free')
"""


def incomplete_profiles(customers: DataFrame) -> DataFrame:
    """Customers missing an occupation or income bracket, with the first piece
    of information they do have (``missing_info``)."""
    return (distinct_customers(customers, ("user_id", "occupation", "income_bracket"))
            .filter(F.col("occupation").isNull() | F.col("income_bracket").isNull())
            .withColumn("missing_info", F.coalesce("occupation", "income_bracket", F.lit("Unknown")))
            .orderBy("user_id"))


INCOMPLETE_PROFILES_SQL = """
SELECT DISTINCT user_id, occupation, income_bracket, coalesce(occupation, income_bracket, 'Unknown') AS missing_info
FROM customers WHERE occupation IS NULL OR income_bracket IS NULL
"""


def users_with_active_device(customers: DataFrame, devices: DataFrame) -> DataFrame:
    """Customers owning at least one active device (a semi join)."""
    active = devices.filter(label("device_status") == "active").select("user_id")
    return distinct_customers(customers, ("user_id", "age")).join(active, "user_id", "left_semi")


USERS_WITH_ACTIVE_DEVICE_SQL = """
SELECT DISTINCT c.user_id, c.age FROM customers c
WHERE EXISTS (SELECT 1 FROM devices d WHERE d.user_id = c.user_id AND lower(rtrim(d.device_status)) = 'active')
"""


def _places(geo: DataFrame) -> DataFrame:
    return geo.select(F.col("location_id").alias("place_id"), "city")


def customer_locations(customers: DataFrame, geo: DataFrame, how: str = "inner") -> DataFrame:
    """Customers with the city of their location.  ``how`` is ``inner`` or
    ``left``; see :func:`customer_locations_full` for the full join."""
    people = distinct_customers(customers, ("user_id", "age", "gender", "location_id"))
    joined = join_small(people, _places(geo), people["location_id"] == F.col("place_id"), how)
    return joined.select("user_id", "age", "gender", "city")


CUSTOMER_LOCATIONS_SQL = """
SELECT c.user_id, c.age, c.gender, g.city
FROM (SELECT DISTINCT user_id, age, gender, location_id FROM customers) c
JOIN geo_location g ON c.location_id = g.location_id
"""

CUSTOMER_LOCATIONS_LEFT_SQL = """
SELECT c.user_id, c.age, c.gender, g.city
FROM (SELECT DISTINCT user_id, age, gender, location_id FROM customers) c
LEFT JOIN geo_location g ON c.location_id = g.location_id
"""


def customer_locations_full(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Full join of customers and places on location.

    Most customers share a few places, and Spark can't split a skewed full join.  The
    customers are therefore left-joined with the small place table, and the places
    that no customer names are added.
    """
    people = distinct_customers(customers, ("user_id", "age", "gender", "location_id"))
    places = _places(geo)
    joined = join_small(people, places, people["location_id"] == F.col("place_id"), "left")
    used = people.select(F.col("location_id").alias("place_id")).distinct()
    unused = places.join(used, "place_id", "left_anti")
    columns = ("user_id", "age", "gender", "city", "place_id")
    return joined.select(*columns).unionByName(unused, allowMissingColumns=True).select(*columns)


def customer_locations_unmatched(customers: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows of the full join where the customer or the city is missing."""
    return customer_locations_full(customers, geo).filter(F.col("user_id").isNull() | F.col("city").isNull())


CUSTOMER_LOCATIONS_FULL_SQL = """
SELECT c.user_id, c.age, c.gender, g.city, g.location_id AS place_id
FROM (SELECT DISTINCT user_id, age, gender, location_id FROM customers) c
FULL JOIN geo_location g ON c.location_id = g.location_id
"""

CUSTOMER_LOCATIONS_UNMATCHED_SQL = """
SELECT c.user_id, c.age, c.gender, g.city, g.location_id AS place_id
FROM (SELECT DISTINCT user_id, age, gender, location_id FROM customers) c
FULL JOIN geo_location g ON c.location_id = g.location_id
WHERE c.user_id IS NULL OR g.city IS NULL
"""


def customer_page(customers: DataFrame, offset: int = 20, size: int = 20) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the customers ordered by age
    (nulls first), then user_id.

    The keys of the page's first and last row are found by counting, and only the
    rows between them are read whole, so a page costs the same wherever it lies.
    """
    found = page(distinct_customers(customers, ("age",)), customers, ["age", "user_id"], offset, size)
    return distinct_customers(found).orderBy(F.col("age").asc_nulls_first(), "user_id")


CUSTOMER_PAGE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM customers) ORDER BY age NULLS FIRST, user_id LIMIT 20 OFFSET 20
"""


def young_customers_vs_coaches(customers: DataFrame, coaches: DataFrame, max_age: int = 30,
                               max_experience: int = 6) -> DataFrame:
    """Customers under ``max_age`` whose age is at least every experience value
    of the coaches with at most ``max_experience`` years.

    ``>= ALL`` over a set without nulls is true for an empty set and otherwise
    means ``>= max``; the set is reduced to its maximum first (one aggregate
    whose single value comes back to the driver), and the comparison is a
    literal filter that reaches the parquet scan.
    """
    bound = coaches.filter(F.col("experience_years") <= max_experience).agg(F.max("experience_years")).first()[0]
    cond = F.col("age") < max_age
    if bound is not None:
        cond = cond & (F.col("age") >= F.lit(int(bound)))
    return distinct_customers(customers, ("user_id", "age")).filter(cond).select("user_id", "age")


YOUNG_CUSTOMERS_VS_COACHES_SQL = """
SELECT DISTINCT user_id, age FROM customers
WHERE age < 30 AND age >= ALL (SELECT experience_years FROM coaches WHERE experience_years <= 6)
"""


def _count_by_user(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def customer_overview(customers: DataFrame, devices: DataFrame, metrics: DataFrame, sessions: DataFrame,
                      purchases: DataFrame) -> DataFrame:
    """One profile line per customer.

    Each fact table is aggregated to one row per user before the joins (with
    map-side partial aggregation), so the joins are one-to-one on user_id and
    share the aggregates' hash partitioning.
    """
    from vitalis.plans.engagement import dedup_sessions

    people = distinct_customers(customers, ("user_id",))
    owned = devices.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count(F.when(label("device_status") == "active", 1)).alias("active_devices"))
    records = distinct_records(metrics, ("user_id", "date")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("date").alias("last_record_date"))
    sess = _count_by_user(dedup_sessions(sessions), "sessions")
    sales = purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
    out = people
    for part in (owned, records, sess, sales):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
        F.coalesce("active_devices", F.lit(0)).cast("long").alias("active_devices"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "last_record_date",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        "total_amount")


CUSTOMER_OVERVIEW_SQL = """
WITH p AS (SELECT DISTINCT user_id FROM customers),
d AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE lower(rtrim(device_status)) = 'active') AS a
      FROM devices GROUP BY user_id),
r AS (SELECT user_id, count(DISTINCT record_id) AS n, max(date) AS last FROM health_metrics GROUP BY user_id),
s AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT device_id, user_id, session_start, session_end
      FROM device_sessions) GROUP BY user_id),
b AS (SELECT user_id, count(*) AS n, sum(amount) AS amt FROM purchases GROUP BY user_id)
SELECT p.user_id, coalesce(d.n, 0)::BIGINT AS devices, coalesce(d.a, 0)::BIGINT AS active_devices,
       coalesce(r.n, 0)::BIGINT AS records, r.last AS last_record_date, coalesce(s.n, 0)::BIGINT AS sessions,
       coalesce(b.n, 0)::BIGINT AS purchases, CAST(b.amt AS DECIMAL(20,2)) AS total_amount
FROM p LEFT JOIN d USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN b USING (user_id)
"""
