"""Analysis scope: classes, codes, years and labels that jobs use as defaults."""

# Primary report class of the analysis, and display labels by class.
CORE_CLASS = "244"
CLASS_LABELS = {
    "244": "Aeronautics and Astronautics",
    "060": "Power plants (propulsion)",
    "701": "Data processing: vehicles/navigation",
}
PANEL_CATEGORY = "Aeronautics & Astronautics"

# Headers of the three key columns in a class report, and the ID used for subtotal rows.
LEVEL_HEADER = "U.S. Regional Level"
ID_HEADER = "ID Code"
TITLE_HEADER = "U.S. Regional Title"
SUBTOTAL_ID = "-- Subtotal --"

# Marker for area-level rows in reports and population files, and the level used for recent totals.
AREA_LEVEL_MARKER = "Statistical Area"
METROPOLITAN_LEVEL = "Metropolitan Statistical Area"

# Maps retired area codes to their current replacements.
AREA_OVERRIDES = {"31100": "31080"}

# Technology code prefixes for aerospace and its space subset, and the categories they map to.
AEROSPACE_PREFIX = "B64"
SPACE_PREFIX = "B64G"
AEROSPACE_LABEL = "Aerospace (CPC B64)"
AVIATION = "Aviation"
SPACE = "Space"
OTHER = "Other"
COMBINED_CATEGORY = "Aviation + Space"
UNASSIGNED = "(unassigned)"

# Label and category of each aerospace subclass of the Cooperative Patent Classification.
SUBCLASSES = {
    "B64B": ("Lighter-than-air aircraft", AVIATION),
    "B64C": ("Aeroplanes; helicopters", AVIATION),
    "B64D": ("Equipment for aircraft", AVIATION),
    "B64F": ("Ground or aircraft-carrier installations", AVIATION),
    "B64U": ("Unmanned aerial vehicles", AVIATION),
    "B64G": ("Cosmonautics; vehicles/equipment", SPACE),
}

# Inclusion filters for patents and inventors.
COUNTRY = "US"
PATENT_TYPE = "utility"

# Inclusive year ranges: all patent records, the class reports, and the records after the reports end.
YearRange = tuple[int, int]
ALL_YEARS: YearRange = (1976, 2024)
PANEL_FIRST_YEAR, PANEL_LAST_YEAR = 2000, 2015
RECENT_YEARS: YearRange = (2016, 2024)

# First year with its own population estimate, and the year of the external control totals.
POPULATION_BASE_YEAR = 2010
CONTROL_YEAR = 2012

# Number of a class's largest areas to include in the sample panel, and to preselect in a comparison.
SAMPLE_AREA_COUNT = 40
DEFAULT_SELECTION_SIZE = 5

# Regex matching the names of the areas compared by default.
COMPARISON_AREA_PATTERN = "Varnholt|Quillmere"
