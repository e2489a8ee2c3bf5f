"""DuckDB SQL for the jobs in ``requests``."""

from rosterlens.plans.common_sql import (
    COURSES_AND_EVENTS,
    WHITE_SPACE,
    academic_year,
    query,
)
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES
from rosterlens.plans.scopes_sql import scoped_tables

_VALIDATED = f"""
    resolved AS (
        SELECT DISTINCT * REPLACE (coalesce(rok, {academic_year("requested_at")}) AS rok),
               coalesce(trim(lower(file_format), '.'), 'csv') AS report_format,
               try(decode(from_base64(regexp_replace(user_info, '{WHITE_SPACE}', '', 'g')))
                   -> '$.userInfo[0].userName') AS name
        FROM audit_requests),
    validated AS (
        SELECT *,
               CASE WHEN json_type(name) = 'VARCHAR' THEN nullif(name ->> '$', '') END AS user_name,
               CASE WHEN coalesce(search_type, '')
                         NOT IN ('Katedra', 'Fakulta', 'Učitel', 'Studijní program')
                    THEN 'search_type'
                    WHEN coalesce(list_max(search_target), '') = '' THEN 'search_target'
                    WHEN report_format NOT IN ('csv', 'xlsx') THEN 'file_format'
                    WHEN user_name IS NULL THEN 'user' END AS problem
        FROM resolved)
"""

REQUEST_VALIDATION = query(
    _VALIDATED,
    """
    SELECT request_id, rok, rok || '/' || (CAST(rok AS BIGINT) + 1) AS year_label, report_format,
           user_name, problem
    FROM validated
    """,
)

RUN_AUDIT_REQUESTS = query(
    _VALIDATED,
    """served AS (
        FROM validated WHERE problem IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_name, report_format
            ORDER BY requested_at DESC, request_id DESC) = 1)""",
    scoped_tables("request_id IN (SELECT request_id FROM served)"),
    COURSES_AND_EVENTS,
    RULE_CLAUSES,
    """
    SELECT request_id, rule, stem || '_' || user_name || '.' || report_format AS file_name,
           (SELECT count(*) FROM report_row r
            WHERE r.audit = request_id AND r.rule = report.rule) AS report_rows,
           coalesce(list_contains(wishes, rule), true) AS shown
    FROM served, report
    """,
)
