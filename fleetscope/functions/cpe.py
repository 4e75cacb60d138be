"""CPE 2.3 software names from installed-software records, as column expressions.

Every step is a built-in regex or map lookup, so the whole derivation stays
inside whole-stage code generation.  Patterns carry ``(?U)`` so that ``\\s``,
``\\w``, ``\\d`` and case folding follow Unicode, as the names in the data do.
Each stage is a separate projection (see ``operators.cpe``) so the nested
``when`` trees do not multiply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.text import WS, col_of, strip

# --- Vendor ----------------------------------------------------------------

# Debian/Ubuntu maintainer lines ("Name <x@ubuntu.com>") carry no vendor.
MAINTAINER_LINE = (r"(?U)^[\w\s.-]+<[\w.+-]+@(?:ubuntu|debian|lists\.ubuntu)\.(?:com|org)>$")
# Any <...> part (e-mail addresses) with the white space around it.
ANGLE_PART = rf"(?U){WS}*<[^>]+>{WS}*"
# One trailing legal-form suffix, optionally after a comma.
LEGAL_SUFFIX = rf"(?iU),?{WS}*(?:Corporation|Inc\.?|LLC\.?|Ltd\.?|and/or its affiliates){WS}*$"

# Canonical vendor names: normalised raw vendor -> CPE vendor.
VENDOR_ALIASES = {
    "microsoft_corporation": "microsoft",
    "oracle_and/or_its_affiliates": "oracle",
    "oracle_america": "oracle",
    "rapid7_inc": "rapid7",
    "rapid7,_llc.": "rapid7",
    "red_hat,_inc.": "redhat",
    "red_hat": "redhat",
    "mozilla.org": "mozilla",
    "screenconnect_software": "connectwise",
    "shining_light_productions": "openssl",
    "palo_alto_networks": "paloaltonetworks",
    "docs-hosted-app-own@google.com": "google",
    "notepad++": "don_ho",
    "apple_(signed)": "apple",
    "amazon_linux": "amazon",
    "amazon.com": "amazon",
    "amazon_web_services": "amazon",
    "rocky_enterprise_software_foundation": "rockylinux",
    "python_software_foundation": "python",
    "azure_container_upstream": "microsoft",
    "blobfuse_v-team": "microsoft",
    "azure_storage_xnfs_team": "microsoft",
    "rocky": "rockylinux",
    "fedora_project": "fedoraproject",
    "sun_microsystems": "sun",
    "adobe_systems_incorporated": "adobe",
    "(none)": "",
}

# Products reported under the wrong vendor: (vendor, product) -> vendor.
VENDOR_OVERRIDES = {
    ("microsoft", "chrome"): "google",
    ("microsoft", "chrome_installer"): "google",
    ("microsoft", "google_updater"): "google",
    ("microsoft", "google_installer"): "google",
}

# --- Product ---------------------------------------------------------------

# Brackets naming an architecture, with the white space on both sides.
PAREN_ARCH = rf"(?U){WS}*\([^)]*\b(?:x64|x86|arm64|amd64)\b[^)]*\){WS}*"
# A trailing bracketed lower-case hex hash.
PAREN_HASH = rf"(?U){WS}*\([0-9a-f]+\){WS}*$"
# Everything from the first hyphen followed by a digit or dot.
VERSION_TAIL = rf"(?U){WS}*-{WS}*[\d.][^\n]*$"
# A trailing version: _1, _1.2 or _v1.2, with any _(...) after it.
PRODUCT_VERSION_SUFFIX = r"(?U)_v?\d+(?:\.\d+)*(?:_\([^\n]*\))?$"
APP_SUFFIX = r"\.app$"
MICROSOFT_PREFIX = r"^microsoft_"
# Package-name parts stripped for Linux distribution vendors.
ARCH_SUFFIX = r"-(?:amd64|x86_64|arm64|aarch64|i386|i686|noarch|ppc64le|s390x)$"
LINUX_PKG_PREFIX = r"(?U)^(?:python3?(?:\.\d+)?|perl|rubygem)-"
LINUX_PKG_SUFFIX = (
    r"-(?:server|client|libs|lib|libelf|common|dev|devel|utils|tools|bin|data|doc"
    r"|modules|headers|image|cloud-tools|runtime|event|extra|extras|base|plugins"
    r"|minimal|core|firmware|whence)$"
)

# Vendors whose products are distribution packages (the empty vendor included).
LINUX_VENDORS = (
    "redhat", "centos", "rockylinux", "amazon", "",
    "debian", "ubuntu", "suse", "fedora", "fedoraproject",
    "oracle", "sun", "docker",
)

# Canonical product names: (vendor, product) -> CPE product.
PRODUCT_ALIASES = {
    ("microsoft", "defender_signature"): "windows_defender_security_intelligence_updates",
    ("microsoft", "defender_engine"): "windows_defender",
    ("microsoft", "malware_protection"): "windows_defender",
    ("crowdstrike", "falcon_sensor"): "falcon",
    ("paloaltonetworks", "global_protect"): "globalprotect",
    ("google", "chrome_installer"): "chrome",
    ("google", "google_updater"): "chrome",
    ("google", "google_installer"): "chrome",
}

# ASCII punctuation escaped in a CPE component: all of it except * ? . _ -
CPE_SPECIAL = r"""[\\!"#$%&'()+,/:;<=>@\[\]^`{|}~]"""


def _map_literal(pairs: dict) -> Column:
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def _pair_key(vendor: Column, product: Column) -> Column:
    return F.concat_ws("\u0000", vendor, product)


def _pair_map(pairs: dict) -> Column:
    return _map_literal({f"{v}\u0000{p}": out for (v, p), out in pairs.items()})


def vendor_cleaned(raw: str | Column) -> Column:
    """Vendor steps before aliasing: drop maintainer lines, addresses, legal suffixes."""
    raw = col_of(raw)
    v = strip(F.regexp_replace(raw, ANGLE_PART, ""))
    v = strip(F.regexp_replace(v, LEGAL_SUFFIX, ""))
    v = F.replace(F.lower(v), F.lit(" "), F.lit("_"))
    v = F.regexp_replace(F.regexp_replace(F.regexp_replace(v, "_+$", ""), ",+$", ""), "_+$", "")
    return (F.when(raw.isNull() | (raw == ""), F.lit(""))
            .when(strip(raw).rlike(MAINTAINER_LINE), F.lit(""))
            .otherwise(v))


def vendor_aliased(cleaned: str | Column, aliases: dict | None = None) -> Column:
    """The canonical vendor for a cleaned vendor name (``aliases`` defaults to the built-in table)."""
    cleaned = col_of(cleaned)
    return F.coalesce(F.try_element_at(_map_literal(VENDOR_ALIASES if aliases is None else aliases), cleaned),
                      cleaned)


def normalize_vendor(raw: str | Column, aliases: dict | None = None) -> Column:
    return vendor_aliased(vendor_cleaned(raw), aliases)


def product_base(raw: str | Column) -> Column:
    """Vendor-independent product steps: brackets, version tail, case, spaces."""
    raw = col_of(raw)
    p = strip(F.regexp_replace(raw, PAREN_ARCH, ""))
    p = strip(F.regexp_replace(p, PAREN_HASH, ""))
    p = strip(F.regexp_replace(p, VERSION_TAIL, ""))
    p = F.replace(F.lower(p), F.lit(" "), F.lit("_"))
    return F.when(raw.isNull() | (raw == ""), F.lit("")).otherwise(p)


def product_for_vendor(base: str | Column, vendor: str | Column) -> Column:
    """Vendor-dependent product steps on the output of :func:`product_base`."""
    p, vendor = col_of(base), col_of(vendor)
    p = F.when(vendor == "apple", F.regexp_replace(p, APP_SUFFIX, "")).otherwise(p)
    p = F.when(vendor == "microsoft", F.regexp_replace(p, MICROSOFT_PREFIX, "")).otherwise(p)
    linux = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        p, ARCH_SUFFIX, ""), LINUX_PKG_PREFIX, ""), LINUX_PKG_SUFFIX, "")
    p = F.when(vendor.isin(*LINUX_VENDORS), linux).otherwise(p)
    return F.regexp_replace(p, PRODUCT_VERSION_SUFFIX, "")


def product_aliased(product: str | Column, vendor: str | Column, aliases: dict | None = None) -> Column:
    """The canonical product for a (vendor, product) pair (``aliases`` defaults to the built-in table)."""
    product, vendor = col_of(product), col_of(vendor)
    alias = F.try_element_at(_pair_map(PRODUCT_ALIASES if aliases is None else aliases), _pair_key(vendor, product))
    return F.when(alias.isNotNull() & (alias != ""), alias).otherwise(product)


def vendor_overridden(vendor: str | Column, product: str | Column, overrides: dict | None = None) -> Column:
    """The corrected vendor of products reported under another one (built-in table by default)."""
    vendor, product = col_of(vendor), col_of(product)
    table = VENDOR_OVERRIDES if overrides is None else overrides
    return F.coalesce(F.try_element_at(_pair_map(table), _pair_key(vendor, product)), vendor)


def normalize_version(raw: str | Column) -> Column:
    """Trim, cut at the first '+'; an empty result is '*'."""
    v = F.substring_index(strip(col_of(raw)), "+", 1)
    return F.coalesce(F.nullif(v, F.lit("")), F.lit("*"))


def escape_component(value: str | Column) -> Column:
    """Backslash-escape CPE special characters; empty or null becomes '*'."""
    v = col_of(value)
    return F.when(v.isNull() | (v == ""), F.lit("*")).otherwise(
        F.regexp_replace(v, CPE_SPECIAL, r"\\$0"))


def format_cpe(vendor: str | Column, product: str | Column, version: str | Column,
               part: str = "a") -> Column:
    """``cpe:2.3:{part}:{vendor}:{product}:{version}`` followed by seven ``*`` fields."""
    return F.concat_ws(":", F.lit("cpe"), F.lit("2.3"), F.lit(part),
                       escape_component(vendor), escape_component(product),
                       escape_component(version), *([F.lit("*")] * 7))


def raw_vendor(raw: str | Column) -> Column:
    """Raw mode: trimmed, lower-cased, spaces as '_'."""
    return F.coalesce(F.replace(F.lower(strip(col_of(raw))), F.lit(" "), F.lit("_")), F.lit(""))


def raw_version(raw: str | Column) -> Column:
    return F.coalesce(F.nullif(strip(col_of(raw)), F.lit("")), F.lit("*"))
