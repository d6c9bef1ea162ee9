"""Column layouts of the raw exports.

Exports are plain text: every column is a nullable string and is addressed by
its position.  The names below are the ones the library gives each position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Police complaint export, positions 0..23.
COMPLAINT_COLUMNS: tuple[str, ...] = (
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm",
    "rpt_dt", "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd",
    "law_cat_cd", "juris_desc", "boro_nm", "precinct_cd", "loc_of_occur",
    "premises_desc", "parks_nm", "hadevelopt", "x_coord", "y_coord", "latitude",
    "longitude", "lat_lon",
)

# The eight complaint columns kept by the core cleaner, in output order.
CORE_COLUMNS: tuple[str, ...] = (
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "rpt_dt", "ky_cd",
    "crm_atpt_cptd_cd", "law_cat_cd", "boro_nm",
)

# City service request export, positions 0..25.
SERVICE_REQUEST_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "address_type", "city", "landmark", "facility_type", "status", "due_date",
    "resolution_description", "resolution_updated_date", "community_board", "bbl",
    "borough", "latitude", "longitude",
)

# The service request positions read by the request cleaner: agency,
# location type and borough.
SERVICE_REQUEST_GATED_POSITIONS: tuple[int, ...] = (3, 7, 23)
SERVICE_REQUEST_GATED_COLUMNS: tuple[str, ...] = ("agency", "location_type", "borough")

# Crime incident export; read by header name.
INCIDENT_COLUMNS: tuple[str, ...] = (
    "id", "casenumber", "date_t", "block", "iucr", "primarytype", "description",
    "locationdescription", "arrest", "domestic", "beat", "district", "ward",
    "communityarea", "fbicode", "xcoordinate", "ycoordinate", "year_t", "updatedon",
    "latitude", "longitude",
)


def text_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    """An all-string, all-nullable schema: exports are text, never inferred."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Versions of complaints: the export that delivers them and the core columns.
COMPLAINT_EXPORT_SCHEMA = T.StructType(
    [T.StructField("export_id", T.LongType()), T.StructField("exported_on", T.DateType())]
    + list(text_schema(CORE_COLUMNS))
)
