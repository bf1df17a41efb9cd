"""DuckDB SQL fragments shared by the reference SQL of several reports.

They restate, in DuckDB's dialect, rules the Spark code applies with
:mod:`reviewhouse.functions`: the strict time parse and the day-name mapping.
"""

from reviewhouse.plans.loads import (
    LOAD_CHECKINS_SQL,
    LOAD_REVIEW_SENTIMENT_SQL,
    LOAD_REVIEW_WORDS_SQL,
    LOAD_REVIEWS_SQL,
    LOAD_TIPS_SQL,
)


def strict_ts(column: str) -> str:
    """Timestamp for text exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END)"
    )


def day_name(column: str) -> str:
    """Mon..Sun for a day name in any case with surrounding spaces, else NULL."""
    key = f"lower(trim({column}))"
    whens = " ".join(f"WHEN '{d.lower()}' THEN '{d}'" for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"))
    return f"(CASE {key} {whens} END)"


LOADED = f"""
loaded_reviews AS ({LOAD_REVIEWS_SQL}),
loaded_tips AS ({LOAD_TIPS_SQL}),
loaded_checkins AS ({LOAD_CHECKINS_SQL}),
loaded_words AS ({LOAD_REVIEW_WORDS_SQL}),
loaded_sentiment AS ({LOAD_REVIEW_SENTIMENT_SQL})
"""
