"""DuckDB reference queries for the revenue plans."""

from farebox.plans.common_sql import COMBINED_RAW_TRIPS, revenue_report

CONFORMED_TRIP_UNION = f"SELECT * FROM {COMBINED_RAW_TRIPS}"

TRIPS_BY_SERVICE = (
    f"SELECT service_type, count(*) AS trips FROM {COMBINED_RAW_TRIPS} GROUP BY ALL"
)

MONTHLY_REVENUE_REPORT = revenue_report(COMBINED_RAW_TRIPS)

YEARLY_REVENUE_TO_WAREHOUSE = revenue_report(
    f"(SELECT * FROM {COMBINED_RAW_TRIPS} WHERE file_month LIKE '2021-%')"
)
