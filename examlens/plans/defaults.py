"""The dashboard's default selection.

When a view is opened without a choice, the dashboard shows these
parameters; batch jobs for a single view use them unless told otherwise.
"""

from __future__ import annotations

from examlens.schema import DEFAULT_METRIC

METRIC = DEFAULT_METRIC
# A branch campus split from its parent by the campus recodes.
INSTITUTION = "UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS."
# Peer shown in the trend view (an institution of the same region).
TREND_PEER = "CORPORACIÓN L'ESTEL DEL MAR"
# Peer of the program comparison: the parent campus.
COMPARE_PEER = "UNIVERSIDAD ROBLEDAL ALTO-CAPITAL D.C."
# Institutions highlighted in the institution league table.
HIGHLIGHT = "ROBLEDAL"
# Program search of the program league table.
SEARCH = "PSICOLOG"
# Ranking scope of the program league table (None means national).
SCOPE = None
# Scope whose institutions are compared pairwise.
PAIR_SCOPE = "Litoral"
