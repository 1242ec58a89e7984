"""DuckDB SQL reference queries for the insight jobs that produce exact results."""


def _lowercase_name(column: str) -> str:
    """Build a SQL expression that trims and lowercases a name column.

    DuckDB lowercases one character at a time, so the two Unicode special cases (dotted capital I
    and final sigma) are handled explicitly.
    """
    normalized_expr = f"replace(trim({column}, ' '), 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({normalized_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


PERSON_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT employee_id, birth_date, {_lowercase_name("first_name")} AS given,
        {_lowercase_name("last_name")} AS surname,
        CASE WHEN national_id SIMILAR TO '[0-9]{{11}}' THEN nullif(national_id, '00000000000') END
            AS usable_id
    FROM employees
),
links AS (
    SELECT a.employee_id AS source, b.employee_id AS target
    FROM records a JOIN records b USING (usable_id)
    UNION
    SELECT a.employee_id, b.employee_id
    FROM records a JOIN records b USING (birth_date, given, surname)
),
reached AS (
    SELECT employee_id, employee_id AS source FROM employees
    UNION
    SELECT employee_id, target FROM reached JOIN links USING (source)
)
SELECT employee_id, person_id, count(*) OVER (PARTITION BY person_id) AS records,
    count(DISTINCT fk_company_id) OVER (PARTITION BY person_id) AS tenants
FROM employees
JOIN (SELECT employee_id, min(source) AS person_id FROM reached GROUP BY ALL) USING (employee_id)
"""
