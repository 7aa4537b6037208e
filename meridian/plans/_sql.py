"""Shared SQL text for the equivalent-SQL checks (DuckDB dialect, tables registered as views by name)."""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km in SQL, the same formula as ``meridian.functions.haversine_km``."""
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))")
    clamped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({clamped}), sqrt(1 - {clamped})))"


DAY_PART_SQL = """CASE WHEN {h} BETWEEN 6 AND 11 THEN 'morning' WHEN {h} BETWEEN 12 AND 17 THEN 'afternoon'
 WHEN {h} BETWEEN 18 AND 23 THEN 'evening' WHEN {h} BETWEEN 0 AND 5 THEN 'night' END"""

TRAIN_SQL = ("substr(md5(concat('42:', CAST(user_id AS VARCHAR), ':', CAST(movie_id AS VARCHAR))), 1, 8) "
             "< 'cccccccd'")
