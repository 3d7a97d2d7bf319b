"""Expressions that extract values from raw access log lines.

Regex matching dominates the cost of a log scan. These patterns run in linear time, and each
starts with a cheap character check so that the expensive part runs at only a few positions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# User-agent substrings that identify crawlers and scripted clients.
CRAWLER_NAMES = (
    "Googlebot",
    "OkHttp library",
    "Headless Chrome",
    "Python HTTP library",
    "cURL",
    "Nessus",
    "Facebook",
    "Bingbot",
    "AhrefsBot",
    "SemrushBot",
    "Chrome-Lighthouse",
    "Adbeat",
    "Comscore",
    "Proximic",
    "Bytespider",
    "PetalBot",
)

# File extensions classified as graphics.
GRAPHIC_EXTENSIONS = (
    "gif",
    "jpeg",
    "jpg",
    "pdf",
    "png",
    "tiff",
    "tif",
    "psd",
    "eps",
    "bmp",
)

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = r"\.".join([_OCTET_PATTERN] * 4)
_IPV4_CANDIDATE_PATTERN = r"[0-9][0-9]{0,2}+\.[0-9]{1,3}+\.[0-9]{1,3}+\.[0-9.]++"
_URL_HOST_PATTERN = r"https?://([A-Za-z0-9.-]*+)"


def _build_prefix_char_classes(words: Sequence[str]) -> list[str]:
    """Build a regex character class for each leading position of ``words``, up to three."""
    if not words or not all(words):
        raise ValueError("Expected at least one word, and no empty word")
    prefix_length = min(3, *map(len, words))
    return [
        f"[{re.escape(''.join(sorted({word[i] for word in words})))}]"
        for i in range(prefix_length)
    ]


def _build_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def names_crawler(line: Column, names: Sequence[str] = CRAWLER_NAMES) -> Column:
    """Check whether the line contains any of ``names`` as a case-sensitive substring."""
    prefix_classes = _build_prefix_char_classes(names)
    return line.rlike(
        f"(?s){''.join(prefix_classes)}(?<=(?={_build_alternation(names)}).{{{len(prefix_classes)}}})"
    )


def extract_external_domains(line: Column, site: str, all_urls: bool = False) -> Column:
    """Extract an array of domains (last two host labels) from the line's first URL or all URLs.

    Return null if the line contains ``site``. A single-label host produces a null element.
    """

    def extract_domain(host: Column) -> Column:
        normalized_host = F.array_join(F.array_remove(F.split(host, r"\."), ""), ".")
        return F.when(
            normalized_host.contains("."), F.substring_index(normalized_host, ".", -2)
        )

    if all_urls:
        hosts = F.regexp_extract_all(line, F.lit(_URL_HOST_PATTERN))
    else:
        hosts = F.array(F.regexp_extract(line, _URL_HOST_PATTERN, 1))
    return F.when(~line.contains(site), F.transform(hosts, extract_domain))


def mentioned_extensions(
    line: Column, extensions: Sequence[str] = GRAPHIC_EXTENSIONS
) -> Column:
    """Extract every extension that occurs at the end of a word, with or without a preceding dot."""
    pattern = rf"(?={''.join(_build_prefix_char_classes(extensions))}){_build_alternation(extensions)}(?![\p{{L}}\p{{N}}_])"
    return F.regexp_extract_all(line, F.lit(pattern), 0)


def requested_extension(
    path: Column, extensions: Sequence[str] = GRAPHIC_EXTENSIONS
) -> Column:
    """Return the request path's file extension if it is in ``extensions``, otherwise null."""
    file_path = F.substring_index(F.substring_index(path, "?", 1), "#", 1)
    extension = F.substring_index(file_path, ".", -1)
    return F.when(extension.isin(*extensions) & file_path.contains("."), extension)


def platforms(line: Column) -> Column:
    """Extract the text up to the last digit of each parenthesized group with a version number."""
    groups = F.regexp_extract_all(line, F.lit(r"\(([^)]+[0-9])?[^)]*+"))
    return F.transform(
        F.array_remove(groups, ""), lambda text: F.ltrim(text, F.lit("/"))
    )


def addresses(line: Column) -> Column:
    """Extract all non-overlapping IPv4 address matches, from left to right."""
    candidates = F.array_join(
        F.regexp_extract_all(line, F.lit(_IPV4_CANDIDATE_PATTERN), 0), " "
    )
    return F.regexp_extract_all(candidates, F.lit(_IPV4_PATTERN), 0)


def address_number(text: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value, or null if the address is invalid."""
    number = F.aggregate(
        F.split(text, r"\."),
        F.lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.cast("bigint"),
    )
    return F.when(text.rlike(rf"^{_IPV4_PATTERN}\z"), number)
