"""DuckDB SQL fragments shared by the reference queries.

The reference SQL defines each query's expected output and is written for clarity rather than scale. Constants are
deliberately duplicated instead of imported from the library, so that a bug on either side causes a mismatch.
"""

ADOPTED_07 = "adopted_within_07_days"
ADOPTED_90 = "adopted_within_90_days"
ADOPTED_120 = "adopted_within_120_days"
TAGS = ("07", "90", "120")
NAME_COLUMNS = {"farmer": "farmer_name", "trainer": "trainer", "group": "group_name"}

HORIZONS = "(VALUES (7), (90), (120)) AS horizons(horizon)"
LABEL = f"CASE horizon WHEN 7 THEN {ADOPTED_07} WHEN 90 THEN {ADOPTED_90} ELSE {ADOPTED_120} END"
SCORE = "CASE horizon WHEN 7 THEN pred_07 WHEN 90 THEN pred_90 ELSE pred_120 END"
RATES = f"avg({ADOPTED_07}) AS rate_07, avg({ADOPTED_90}) AS rate_90, avg({ADOPTED_120}) AS rate_120"

SESSIONS = """(
    SELECT 'train' AS origin, * FROM train_sessions UNION ALL BY NAME SELECT 'test' AS origin, * FROM test_sessions
)"""

OUTCOMES = f"""(
    SELECT sessions.*, horizon, {SCORE} AS score, {LABEL} AS label, scored_at
    FROM train_sessions AS sessions JOIN horizon_scores USING (id), {HORIZONS}
    WHERE NOT isnan({SCORE})
)"""

DAY = """
    CASE WHEN regexp_full_match(training_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND training_day NOT LIKE '0000%'
    THEN try_cast(training_day AS DATE) END
"""

TOPIC_TEXT = "lower(coalesce(topics_list, 'unknown'))"
TOPIC_COUNT = f"len(string_split({TOPIC_TEXT}, ','))::INT"
TERMS = rf"regexp_extract_all({TOPIC_TEXT}, '[\p{{L}}\p{{N}}_]+')"
WEEKDAY = f"coalesce(isodow({DAY}) - 1, -1)::INT"


def strip_sql(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g')"
    )


TOPICS = f"[{strip_sql('piece')} FOR piece IN string_split({TOPIC_TEXT}, ',')]"


def expand_template(template: str, values, separator: str = ", ") -> str:
    """Substitute each value for every ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(value)) for value in values)


def unpivot_entities_sql(table: str, kinds=tuple(NAME_COLUMNS)) -> str:
    """Build SQL that emits each row once per entity kind, adding ``entity_kind`` and ``entity`` columns."""
    selects = (
        f"SELECT '{kind}' AS entity_kind, {NAME_COLUMNS[kind]} AS entity, * FROM {table}"
        for kind in kinds
    )
    return f"({' UNION ALL '.join(selects)})"


def clip_sql(score: str, low: str = "1e-15", high: str = "1") -> str:
    return f"(CASE WHEN NOT isnan({score}) THEN least(greatest({score}, {low}), {high}) END)"


def log_loss_sql(score: str = "score", label: str = "label") -> str:
    clipped = clip_sql(score, "pow(2, -52)", "1 - pow(2, -52)")
    return f"-({label} * ln({clipped}) + (1 - {label}) * ln(1 - {clipped}))"


def hybrid(a: str = "a", b: str = "b") -> str:
    return f"(0.7 * pow({a}, 0.4) * pow({b}, 0.6) + 0.3 * (0.4 * {a} + 0.6 * {b}))"


def metrics_sql(outcomes: str, keys: str, order_by: str = "score") -> str:
    """Build SQL for per-group class counts, ROC AUC (rank-sum method), average precision and log loss."""
    return f"""(
    SELECT {keys}, count(*) AS n_rows, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
        avg(share_above) FILTER (label = 1) AS average_precision,
        avg({log_loss_sql()}) AS log_loss
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY {keys} ORDER BY {order_by})
                + (count(*) OVER (PARTITION BY {keys}, {order_by}) - 1) / 2 AS mid_rank,
            avg(label) OVER (PARTITION BY {keys} ORDER BY {order_by} DESC) AS share_above
        FROM {outcomes}
    )
    GROUP BY {keys}
)"""


def join_history_sql(sessions: str) -> str:
    """Build SQL that joins the farmer's prior session count and the nine historical rates to each session."""
    joins = " ".join(
        f"""LEFT JOIN (SELECT {column} AS entity, count(id) AS n, {RATES} FROM prior_sessions GROUP BY 1)
            AS past_{kind} ON past_{kind}.entity = sessions.{column}"""
        for kind, column in NAME_COLUMNS.items()
    )
    rates = ", ".join(
        expand_template(
            f"coalesce(past_{kind}.rate_@, overall.rate_@) AS {kind}_@_rate", TAGS
        )
        for kind in NAME_COLUMNS
    )
    return f"""(
    SELECT sessions.*, coalesce(past_farmer.n, 0) AS farmer_prior_count, {rates}
    FROM {sessions} AS sessions {joins}, (SELECT {RATES} FROM prior_sessions) AS overall
)"""
