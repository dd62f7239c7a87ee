"""URL parsing and matching against hand-written allow/block rules."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List if it is available.
COMMON_SUFFIXES = frozenset(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.sg com.tr com.tw "
    "edu.au gov.au gov.uk ne.jp net.au org.au org.uk".split()
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IP_ADDRESS = r"\A(\[.*\]|[0-9.]+)\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host from the first `://` up to `/`, `?` or `#`; empty for null or no `://`."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty for null or no `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")


def public_suffix(name: Column, suffixes: Collection[str] = COMMON_SUFFIXES) -> Column:
    """Return the hostname's longest match in `suffixes`, falling back to its last label; empty for an IP address."""
    return when(name.rlike(_IP_ADDRESS), "").otherwise(
        _suffix_and_labels(name, suffixes, 0)
    )


def registered_domain(
    name: Column, suffixes: Collection[str] = COMMON_SUFFIXES
) -> Column:
    """Return the public suffix plus the preceding label (eTLD+1). IP addresses are returned unchanged."""
    return when(name.rlike(_IP_ADDRESS), name).otherwise(
        _suffix_and_labels(name, suffixes, 1)
    )


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a (`name`, `verdict`) struct for the longest matching rule, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _suffix_and_labels(
    name: Column, suffixes: Collection[str], extra_labels: int
) -> Column:
    result = substring_index(name, ".", -1 - extra_labels)
    for num_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        has_suffix = substring_index(name, ".", -num_labels).isin(
            sorted(s for s in suffixes if s.count(".") + 1 == num_labels)
        )
        result = when(
            has_suffix, substring_index(name, ".", -num_labels - extra_labels)
        ).otherwise(result)
    return result
