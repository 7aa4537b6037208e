"""Column expressions. All are built from Spark SQL functions, so they stay inside code generation."""
from meridian.functions.time import DAY_PARTS, date_parts, day_part, day_part_index
from meridian.functions.tags import split_tokens
from meridian.functions.vectors import cosine_similarity

__all__ = [
    
    "DAY_PARTS", "date_parts", "day_part", "day_part_index", "split_tokens",
    
    "cosine_similarity",
]
