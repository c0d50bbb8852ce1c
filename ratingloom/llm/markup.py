"""Column expressions that extract text, language and domain levels from HTML and URLs.

Every pattern either accepts the end of input in place of a closing delimiter or stops at the next
opening one, so matching takes linear time even on malformed markup.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, code and navigation elements, remaining tags, and character references.
BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
    r"|[a-z/!?][^<>]*>)"
    r"|&#?\w{1,8};"
)
# The three ways to declare a language, in order of precedence.
LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*og:locale["'])[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# A host's TLD, or a country-code second-level domain such as co.uk.
SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


def extract_visible_text(html: Column) -> Column:
    """Return a page's text, replacing markup and boilerplate with spaces."""
    return F.regexp_replace(html, BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return a page's declared primary language subtag in lower case, or null if there is none."""
    matches = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in LANGUAGE_DECLARATION_PATTERNS
    ]
    return F.lower(F.coalesce(*matches))


def extract_domain_levels(url: Column) -> list[Column]:
    """`host`, `site` and `suffix`, such as news.shop.co.uk, shop.co.uk and co.uk; else empty."""
    host = F.regexp_extract(F.lower(url), HOST_PATTERN, 1)
    return [
        host.alias("host"),
        F.regexp_extract(host, rf"(?:^|\.)((?:[^.]+\.)?{SUFFIX_PATTERN})$", 1).alias(
            "site"
        ),
        F.regexp_extract(host, rf"(?:^|\.)({SUFFIX_PATTERN})$", 1).alias("suffix"),
    ]
