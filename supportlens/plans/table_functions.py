"""The assistant's data tools as SQL table functions.

Each tool is registered as a temporary SQL table function over a view, so it
can be called by name from SQL, once or laterally for every row of a table.
Catalyst inlines the function body, so filters still reach the scan and a
lateral call is decorrelated into an aggregate and a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators.lookups import RETURN_POLICY_TITLE
from supportlens.session import quote_identifier

# get_order_history(user_name): interactions of one customer per issue category.
ORDER_HISTORY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(user_name STRING)
RETURNS TABLE (returns_last_12_months INT, issue_category STRING, todays_date DATE)
COMMENT 'Interactions of one customer counted per issue category, with today''s date'
RETURN
  SELECT CAST(COUNT(DISTINCT interaction_id) AS INT) AS returns_last_12_months,
         issue_category,
         {today} AS todays_date
  FROM {view}
  WHERE name = user_name
  GROUP BY issue_category
"""

# get_latest_return(): the newest interaction, projected for the assistant.
LATEST_RETURN_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}()
RETURNS TABLE (purchase_date DATE, issue_category STRING, issue_description STRING, name STRING)
COMMENT 'The most recent customer-service interaction'
RETURN
  SELECT date_from_unix_date(CAST(floor(unix_micros(date_time) / 86400000000) AS INT)) AS purchase_date,
         issue_category, issue_description, name
  FROM {view}
  WHERE date_time IS NOT NULL
  ORDER BY date_time DESC, interaction_id ASC
  LIMIT 1
"""

# get_return_policy(title): the newest dated version of a policy.
RETURN_POLICY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(title STRING DEFAULT '{default_title}')
RETURNS TABLE (policy STRING, policy_details STRING, last_updated DATE,
               window_days INT, defect_window_days INT, restocking_fee DECIMAL(12,2))
COMMENT 'The most recent version of a policy, by exact title'
RETURN
  SELECT policy, policy_details, last_updated, window_days, defect_window_days, restocking_fee
  FROM {view}
  WHERE policy = title AND last_updated IS NOT NULL
  ORDER BY last_updated DESC, policy_details ASC
  LIMIT 1
"""

# get_invoice_details(folder): invoice details of the files below a folder.
INVOICE_DETAILS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(folder STRING)
RETURNS TABLE (path STRING, customer_name STRING, customer_address STRING, invoice_number STRING,
               invoice_date STRING, total_amount STRING, summary STRING, full_text STRING,
               tables ARRAY<STRING>, page_count INT, parse_error STRING)
COMMENT 'Extracted fields, summary, text and tables of the invoice files below a folder'
RETURN
  SELECT path, customer_name, customer_address, invoice_number, invoice_date, total_amount,
         summary, full_text, tables, page_count, parse_error
  FROM {view}
  WHERE folder IS NOT NULL
    AND (folder = '' OR startswith(path, CASE WHEN endswith(folder, '/') THEN folder
                                              ELSE folder || '/' END))
"""

# Lateral call of the order-history function for every distinct stored name.
ORDER_HISTORY_FOR_ALL_NAMES = """
SELECT n.name, h.issue_category, h.returns_last_12_months, h.todays_date
FROM (SELECT DISTINCT name FROM {view} WHERE name IS NOT NULL) AS n,
     LATERAL {function}(n.name) AS h
"""


def _today_sql(as_of: dt.date | str | None) -> str:
    if as_of is None:
        return "current_date()"
    return f"DATE'{dt.date.fromisoformat(str(as_of)).isoformat()}'"


def _view(spark: SparkSession, df: DataFrame, view: str) -> str:
    df.createOrReplaceTempView(view)
    return quote_identifier(view)


def register_order_history(spark: SparkSession, interactions: DataFrame,
                           as_of: dt.date | str | None = None,
                           function: str = "get_order_history",
                           view: str = "interactions") -> str:
    """Register ``get_order_history(user_name)`` over ``interactions``."""
    spark.sql(ORDER_HISTORY_FUNCTION.format(
        function=quote_identifier(function), view=_view(spark, interactions, view),
        today=_today_sql(as_of)))
    return function


def register_latest_return(spark: SparkSession, interactions: DataFrame,
                           function: str = "get_latest_return",
                           view: str = "interactions") -> str:
    """Register ``get_latest_return()`` over ``interactions``."""
    spark.sql(LATEST_RETURN_FUNCTION.format(
        function=quote_identifier(function), view=_view(spark, interactions, view)))
    return function


def register_return_policy(spark: SparkSession, policies: DataFrame,
                           function: str = "get_return_policy",
                           view: str = "policies") -> str:
    """Register ``get_return_policy(title)`` over ``policies``."""
    spark.sql(RETURN_POLICY_FUNCTION.format(
        function=quote_identifier(function), view=_view(spark, policies, view),
        default_title=RETURN_POLICY_TITLE.replace("'", "''")))
    return function


def register_invoice_details(spark: SparkSession, details: DataFrame,
                             function: str = "get_invoice_details",
                             view: str = "invoice_details") -> str:
    """Register ``get_invoice_details(folder)`` over an invoice-details table.

    ``folder`` selects the files whose path lies below it ('' for all).
    """
    spark.sql(INVOICE_DETAILS_FUNCTION.format(
        function=quote_identifier(function), view=_view(spark, details, view)))
    return function


def tool_result(spark: SparkSession, build, schema: str) -> DataFrame:
    """Rows of a data tool, or one ``error, message`` row if building fails."""
    df, failure = safe_tool(build)
    if failure is None:
        return df
    return spark.createDataFrame([(failure["error"], failure["message"])], schema)


def call_table_function(spark: SparkSession, function: str, *args) -> DataFrame:
    """Call a registered table function whose name is a bound parameter."""
    markers = ", ".join(f":a{i}" for i in range(len(args)))
    params = {"f": function, **{f"a{i}": a for i, a in enumerate(args)}}
    return spark.sql(f"SELECT * FROM IDENTIFIER(:f)({markers})", args=params)


def order_history_for_all_names(spark: SparkSession, interactions: DataFrame,
                                as_of: dt.date | str | None = None,
                                view: str = "interactions") -> DataFrame:
    """``get_order_history`` called laterally for every distinct non-null name."""
    function = register_order_history(spark, interactions, as_of=as_of, view=view)
    return spark.sql(ORDER_HISTORY_FOR_ALL_NAMES.format(
        view=quote_identifier(view), function=quote_identifier(function)))


def safe_tool(build, error_columns: tuple[str, str] = ("error", "message")):
    """Run a tool that returns a DataFrame; on failure return the error instead.

    The result is ``(DataFrame | None, dict | None)``: the rows, or an
    ``{error, message}`` record naming the exception, as the assistant's tools
    report failures without raising.
    """
    try:
        df = build()
        df.schema  # force analysis so unknown tables or columns fail here
        return df, None
    except Exception as exc:
        return None, {error_columns[0]: type(exc).__name__, error_columns[1]: str(exc) or repr(exc)}


def sql_table_function(spark: SparkSession, name: str, params: dict[str, str],
                       returns: dict[str, str], body: str, comment: str | None = None) -> str:
    """Register a typed SQL table function ``name(params) RETURNS TABLE(returns)``.

    ``params`` and ``returns`` map names to SQL types; ``body`` is the query
    (it may refer to the parameters by name). Registering again replaces it.
    """
    args = ", ".join(f"{quote_identifier(p)} {t}" for p, t in params.items())
    cols = ", ".join(f"{quote_identifier(c)} {t}" for c, t in returns.items())
    note = "" if comment is None else "COMMENT '" + comment.replace("'", "''") + "'\n"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}({args})\n"
              f"RETURNS TABLE ({cols})\n{note}RETURN {body}")
    return name
