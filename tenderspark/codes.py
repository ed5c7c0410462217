"""Notice type and procurement method codes, with their mappings for each downstream consumer."""

PLAN = 3
TENDER = 4
AWARD = 7
AMENDMENT = 16

OTHER_METHOD = 2

# Notice type labels used in the XML export.
NOTICE_TYPE_LABELS = {
    0: "others",
    1: "pn",
    2: "gpn",
    3: "pp",
    4: "spn",
    5: "rei",
    6: "ppn",
    7: "ca",
    8: "rfc",
    9: "anc",
    10: "prj",
    11: "vc",
    12: "grn",
    13: "acq",
    14: "mrg",
    15: "rpt",
    16: "amd",
}

# Procurement method labels used in the XML export.
METHOD_LABELS = {
    0: "National Competitive Bidding(NCB)",
    1: "International Competitive Bidding (ICB)",
    2: "Other",
}

# Maps notice types to customer feed document types: 1 plan, 2 tender, 3 award, 4 amendment.
FEED_DOCUMENT_TYPES = {2: 1, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 8: 2, 16: 4}

# Notice types counted in each column of the health table.
HEALTH_BUCKETS = {
    "spn": (4, 9),
    "rei": (5, 6, 8),
    "ca": (7,),
    "pp": (2, 3),
    "prj": (10,),
    "other": (0, 1, 11, 12, 13, 14, 15, 16),
}

# Source name suffix by notice type. All other types use the tender suffix.
SOURCE_SUFFIXES = {PLAN: "pp", AWARD: "ca", AMENDMENT: "amd"}
TENDER_SUFFIX = "spn"
