"""Every report with reference SQL matches DuckDB over the same inputs, including odd rows."""

from __future__ import annotations

import pytest

from reviewhouse.plans import analytics as A
from reviewhouse.plans import audits as Q
from reviewhouse.plans import competitors as C
from reviewhouse.plans import exports as X
from reviewhouse.plans import prep as P
from reviewhouse.plans import transforms as T
from reviewhouse.plans import loads as L
from reviewhouse.plans import network as N
from reviewhouse.plans import scorecards as S
from reviewhouse.plans import search as W
from tests.conftest import assert_same_rows, duck_query

CASES = [
    ("load_users", lambda s, d: L.loaded(s, d, "users"), L.LOAD_USERS_SQL),
    ("load_tips", lambda s, d: L.loaded(s, d, "tips"), L.LOAD_TIPS_SQL),
    ("load_businesses", lambda s, d: L.loaded(s, d, "businesses"), L.LOAD_BUSINESSES_SQL),
    ("load_checkins", lambda s, d: L.loaded(s, d, "checkins"), L.LOAD_CHECKINS_SQL),
    ("load_reviews", lambda s, d: L.loaded(s, d, "reviews"), L.LOAD_REVIEWS_SQL),
    ("load_review_words", lambda s, d: L.loaded(s, d, "review_words"), L.LOAD_REVIEW_WORDS_SQL),
    ("load_review_sentiment", lambda s, d: L.loaded(s, d, "review_sentiment"), L.LOAD_REVIEW_SENTIMENT_SQL),
    ("business_review_summary", A.business_review_summary, A.BUSINESS_REVIEW_SUMMARY_SQL),
    ("member_stated_vs_loaded", A.member_stated_vs_loaded, A.MEMBER_STATED_VS_LOADED_SQL),
    ("checkins_by_weekday", A.checkins_by_weekday, A.CHECKINS_BY_WEEKDAY_SQL),
    ("weekly_checkin_totals", A.weekly_checkin_totals, A.WEEKLY_CHECKIN_TOTALS_SQL),
    ("word_frequencies", A.word_frequencies, A.WORD_FREQUENCIES_SQL),
    ("top_words_per_business", A.top_words_per_business, A.TOP_WORDS_PER_BUSINESS_SQL),
    ("sentiment_by_star_rating", A.sentiment_by_star_rating, A.SENTIMENT_BY_STAR_RATING_SQL),
    ("business_sentiment_share", A.business_sentiment_share, A.BUSINESS_SENTIMENT_SHARE_SQL),
    ("business_categories", A.business_categories, A.BUSINESS_CATEGORIES_SQL),
    ("category_review_stats", A.category_review_stats, A.CATEGORY_REVIEW_STATS_SQL),
    ("reviews_with_sentiment", A.reviews_with_sentiment, A.REVIEWS_WITH_SENTIMENT_SQL),
    ("monthly_review_volume", A.monthly_review_volume, A.MONTHLY_REVIEW_VOLUME_SQL),
    ("tips_per_business_monthly", A.tips_per_business_monthly, A.TIPS_PER_BUSINESS_MONTHLY_SQL),
    ("checkin_reconciliation", A.checkin_reconciliation, A.CHECKIN_RECONCILIATION_SQL),
    ("city_review_stats", A.city_review_stats, A.CITY_REVIEW_STATS_SQL),
    ("member_friend_edges", A.member_friend_edges, A.MEMBER_FRIEND_EDGES_SQL),
    ("member_elite_years", A.member_elite_years, A.MEMBER_ELITE_YEARS_SQL),
    ("user_activity_summary", A.user_activity_summary, A.USER_ACTIVITY_SUMMARY_SQL),
    ("count_checkins_from_log", lambda s, d: A.count_checkins(A.tables(d).read(s, "checkin_log")),
     A.COUNT_CHECKINS_FROM_LOG_SQL),
    ("quarantine_overlong_text", Q.quarantine_overlong_text, Q.QUARANTINE_OVERLONG_TEXT_SQL),
    ("width_bytes_audit", Q.width_bytes_audit, Q.WIDTH_BYTES_AUDIT_SQL),
    ("categories_width_audit", Q.categories_width_audit, Q.CATEGORIES_WIDTH_AUDIT_SQL),
    ("validate_reviews", Q.validate_reviews, Q.VALIDATE_REVIEWS_SQL),
    ("validate_members", Q.validate_members, Q.VALIDATE_MEMBERS_SQL),
    ("review_referential_audit", Q.review_referential_audit, Q.REVIEW_REFERENTIAL_AUDIT_SQL),
    ("sentiment_join_audit", Q.sentiment_join_audit, Q.SENTIMENT_JOIN_AUDIT_SQL),
    ("words_of_dropped_reviews", Q.words_of_dropped_reviews, Q.WORDS_OF_DROPPED_REVIEWS_SQL),
    ("duplicate_row_audit", Q.duplicate_row_audit, Q.DUPLICATE_ROW_AUDIT_SQL),
    ("malformed_record_audit", Q.malformed_record_audit, Q.MALFORMED_RECORD_AUDIT_SQL),
    ("partitioned_review_export", X.partitioned_review_export, X.PARTITIONED_REVIEW_EXPORT_SQL),
    ("stage_reviews_gzip_csv", X.stage_reviews_gzip_csv, X.STAGE_REVIEWS_GZIP_CSV_SQL),
    ("create_if_absent_load", X.create_if_absent_load, L.LOAD_REVIEWS_SQL),
    ("fail_if_exists_load", X.fail_if_exists_load, L.LOAD_REVIEWS_SQL),
    ("tokenize_review_words", P.tokenize_review_words, P.TOKENIZE_REVIEW_WORDS_SQL),
    ("clean_reviews", P.clean_reviews, P.CLEAN_REVIEWS_SQL),
    ("count_checkins_from_log_job", P.count_checkins_from_log, P.COUNT_CHECKINS_FROM_LOG_SQL),
    ("declared_schema_scan", T.declared_schema_scan, T.DECLARED_SCHEMA_SCAN_SQL),
    ("schema_transform_reviews", T.schema_transform_reviews, T.SCHEMA_TRANSFORM_REVIEWS_SQL),
    ("schema_transform_businesses", T.schema_transform_businesses, T.SCHEMA_TRANSFORM_BUSINESSES_SQL),
    ("business_rating_trend", S.business_rating_trend, S.BUSINESS_RATING_TREND_SQL),
    ("business_scorecard", S.business_scorecard, S.BUSINESS_SCORECARD_SQL),
    ("word_star_ratings", S.word_star_ratings, S.WORD_STAR_RATINGS_SQL),
    ("coordinated_reviewers", N.coordinated_reviewers, N.COORDINATED_REVIEWERS_SQL),
    ("nearest_competitors", C.nearest_competitors, C.NEAREST_COMPETITORS_SQL),
    ("search_reviews", W.search_reviews, W.SEARCH_REVIEWS_SQL),
    ("sql_transform", T.sql_transform_reviews, T.SQL_TRANSFORM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_report_matches_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck_query(root, sql))
