"""Column expressions for movie titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue conventions: a leading article is moved after the name, a colon starts a subtitle,
# and genres are pipe-delimited.
TRAILING_ARTICLE = ", The"
SUBTITLE_SEPARATOR = ":"
GENRE_SEPARATOR = r"\|"


def short_title(title: Column) -> Column:
    """Shorten a title by removing the first ', The' and truncating at the first colon."""
    without_article = F.regexp_replace(title, rf"(?s)\A(.*?){TRAILING_ARTICLE}", "$1")
    return F.substring_index(without_article, SUBTITLE_SEPARATOR, 1)


def parse_genres(genres: Column) -> Column:
    """Split a genre string into an array of distinct, trimmed, non-empty names."""
    names = F.transform(F.split(genres, GENRE_SEPARATOR), lambda name: F.trim(name))
    return F.array_remove(F.array_distinct(names), "")
