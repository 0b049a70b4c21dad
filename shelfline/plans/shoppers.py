"""Shopper jobs: the login view by email, logins shared by several accounts,
and labelled addresses flattened to rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import table_root
from ..sources.sinks import publish_table
from ..sources.tables import read_table

EMAIL_VIEW_COLUMNS = [
    "email", "customer_id", "phone_number", "firstname", "lastname",
    "addresses", "sex", "birth_date", "last_10_products_views",
]


def email_view(shoppers: DataFrame, email: str | None = None) -> DataFrame:
    """Shoppers with an email, keyed by (email, customer_id); emails kept exactly; no password.

    With ``email``, only the accounts behind that exact login.
    """
    view = shoppers.filter(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
    if email is not None:
        view = view.filter(F.col("email") == email)
    return view.select(*EMAIL_VIEW_COLUMNS)


def customer_email_view(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the login view, sorted by email."""
    view = email_view(read_table(spark, root, "shoppers"))
    version = publish_table(view, table_root(spark, "customer_by_email"), sort_by=["email", "customer_id"])
    return spark.read.parquet(version)


def customer_login_lookup(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """The accounts behind one typed email, read by key from the stored login view.

    Without ``email``, the one that most accounts hold (the smallest of equals).
    """
    view = customer_email_view(spark, root)
    if email is None:
        most = view.groupBy("email").count().orderBy(F.col("count").desc(), "email").first()
        if most is None:
            return view
        email = most["email"]
    return view.filter(F.col("email") == email)


def shared_emails(view: DataFrame) -> DataFrame:
    """Rows of emails held by two or more accounts, with the number of accounts.

    Accounts are counted per email with a partial aggregate and joined back,
    so one very common email is pre-counted in every task rather than
    gathered into one window partition.
    """
    counts = view.groupBy("email").agg(F.count(F.lit(1)).alias("accounts")).filter("accounts >= 2")
    return view.select("email", "customer_id").join(counts, "email").select("email", "customer_id", "accounts")


def shared_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Logins that resolve to several accounts."""
    return shared_emails(email_view(read_table(spark, root, "shoppers")))


def addresses(shoppers: DataFrame, label: str | None = None) -> DataFrame:
    """One row per labelled address of each shopper; a null or empty map gives none.

    With ``label``, only addresses under that exact label.
    """
    exploded = shoppers.select("customer_id", F.explode("addresses").alias("label", "address"))
    if label is not None:
        exploded = exploded.filter(F.col("label") == label)
    return exploded.select("customer_id", "label", *[F.col(f"address.{f}").alias(f) for f in schemas.ADDRESS_FIELDS])


def customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers' labelled address maps flattened to one row per address."""
    return addresses(read_table(spark, root, "shoppers"))


# Expected results as DuckDB SQL, over views named like the tables.
EMAIL_VIEW_SQL = """
SELECT email, customer_id, phone_number, firstname, lastname, addresses, sex, birth_date, last_10_products_views
FROM shoppers WHERE email IS NOT NULL
"""
SHARED_EMAILS_SQL = """
SELECT email, customer_id, count(*) OVER (PARTITION BY email) AS accounts
FROM shoppers WHERE email IS NOT NULL
QUALIFY accounts >= 2
"""
ADDRESSES_SQL = """
SELECT customer_id, e.key AS label, e.value.street, e.value.street2, e.value.street3, e.value.city,
       e.value.postal_code, e.value.state, e.value.country, e.value.phone_number
FROM (SELECT customer_id, unnest(map_entries(addresses)) AS e FROM shoppers WHERE addresses IS NOT NULL) t
"""

LOGIN_LOOKUP_SQL = f"""
WITH v AS ({EMAIL_VIEW_SQL})
SELECT * FROM v WHERE email = (SELECT email FROM v GROUP BY email ORDER BY count(*) DESC, email LIMIT 1)
"""
