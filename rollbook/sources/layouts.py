"""Layouts of the CSV feeds that districts send, and schemas of the stored tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# Composite key for a student in an extract. Local IDs are only unique within a district.
STUDENT_KEY = ("district", "local_student_id")

# Strings treated as null when they match the entire field value. The episode feed uses its own set.
STANDARD_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)
EPISODE_NULL_TOKENS = ("", " ", "NA", "nan")

# Lineage columns added by the loader, with their types. Within a file, `row_id` increases in line order.
LOADER_COLUMNS = {
    "row_id": "bigint",
    "district": "string",
    "file_name": "string",
    "file_path": "string",
    "modified_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Layout:
    """Layout of one CSV file type and the extract table it is loaded into."""

    table: str
    feed: str
    # Maps each extract column name to its CSV header.
    headers: Mapping[str, str]
    # File name within the feed's ZIP archive, if the feed is zipped.
    member: str | None = None
    loader_columns: tuple[str, ...] = ("row_id", "district")
    null_tokens: tuple[str, ...] = STANDARD_NULL_TOKENS

    @property
    def fields(self) -> list[str]:
        """Names of the string columns read from the CSV file."""
        return list(self.headers)

    @property
    def schema(self) -> str:
        """The extract table's schema as a DDL string."""
        loader_ddl = [f"{name} {LOADER_COLUMNS[name]}" for name in self.loader_columns]
        return ", ".join([*loader_ddl, *(f"{name} string" for name in self.fields)])


DEMOGRAPHICS = Layout(
    table="roster_demographics",
    feed="roster",
    member="demographics.csv",
    headers={
        "sourced_id": "sourcedId",
        "record_status": "status",
        "birth_date": "birthDate",
        "sex": "sex",
    },
)
USERS = Layout(
    table="roster_users",
    feed="roster",
    member="users.csv",
    headers={
        "sourced_id": "sourcedId",
        "record_status": "status",
        "user_role": "role",
        "school_code": "orgSourcedIds",
        "given_name": "givenName",
        "family_name": "familyName",
        "grades": "grades",
    },
)
SUPPLEMENT = Layout(
    table="roster_supplement",
    feed="supplement",
    headers={
        "per_id": "PER_ID",
        "lep_status": "LEP_STATUS",
        "parent_permission_code": "PARENT_PERMISSION_CODE",
        "home_language": "HOME_LANGUAGE",
        "student_language": "STUDENT_LANGUAGE",
        "date_enrolled_district": "DATE_ENROLLED_DISTRICT",
        "iep": "IEP",
    },
)
STUDENTS = Layout(
    table="sis_students",
    feed="students",
    headers={
        "local_student_id": "LocalStudentID",
        "first_name": "FirstName",
        "last_name": "LastName",
        "school_code": "SchoolCode",
        "student_status": "StudentStatus",
        "grade": "Grade",
        "native_language": "NativeLanguage",
        "dyslexia_identified": "Dyslexia_Identified",
        "dyslexia_dismissal_date": "Dyslexia_Dismissal_Date",
        "home_lang": "HomeLang",
        "years_in_us_schools": "YearsInUSSchools",
        "date_entered_in_us": "DateEnteredInUS",
        "enrolled_date": "EnrolledDate",
        "graduation_date": "GraduationDate",
        "lep_start_date": "LEPStartDate",
        "lep_end_date": "LEPEndDate",
        "lep_monitoring_start_date": "LEPMonitoringStartDate",
        "is_bil_lote_credit": "IsBilLoteCredit",
        "first_entry_dt": "First Entry Dt",
    },
)
HISTORY = Layout(
    table="program_history",
    feed="history",
    headers={
        "local_student_id": "LocalStudentID",
        "lep_start_date": "LEPStartDate",
        "lep_end_date": "LEPEndDate",
        "first_entry_dt": "First Entry Dt",
        "years_in_us_schools": "YearsInUSSchools",
        "bil_credit_date": "IsBilLoteCredit Assessment Met Date",
        "home_lang": "HomeLang",
        "refused_services": "RefusedServices",
        "parent_permission_codes": "ParentPermissionCodes",
        "lep_status": "LEPStatus",
        "program_participation": "Program Participation",
        "remarks": "Remarks",
    },
)
EPISODES = Layout(
    table="learner_episodes",
    feed="episodes",
    loader_columns=("row_id", "district", "file_name", "modified_at"),
    null_tokens=EPISODE_NULL_TOKENS,
    headers={
        "local_student_id": "Local Student ID",
        "race": "Race",
        "start_date": "Start Date",
        "end_date": "End Date",
        "years_in_us_schools": "Years in U.S. Schools",
        "elp_designation": "ELP Designation",
        "parent_permission_code": "Parent Permission Code",
    },
)
ASSESSMENTS = Layout(
    table="oral_assessments",
    feed="assessment",
    loader_columns=("row_id", "district", "file_path", "modified_at"),
    headers={
        "local_student_id": "Student_ID",
        "grade_assessed": "Grade Assessed",
        "oral_test_date": "Oral_Test_Date",
        "oral_scaled_score": "Oral_Scaled_Score",
        "oral_prof_level": "Oral_Prof_Level",
        "oral_percentile": "Oral_Percentile",
        "oral_raw_score": "Oral_Raw_Score",
        "oral_score_level": "Oral_Score_Level",
        "oral_plac_nce": "Oral_Plac_NCE",
        "oral_levels_taken": "Oral_Levels_Taken",
    },
)

LAYOUTS = (DEMOGRAPHICS, USERS, SUPPLEMENT, STUDENTS, HISTORY, EPISODES, ASSESSMENTS)

# Maps each feed to its required archive members. Plain CSV feeds have none.
FEED_MEMBERS = {
    layout.feed: tuple(
        other.member for other in LAYOUTS if other.feed == layout.feed and other.member
    )
    for layout in LAYOUTS
}


@dataclass(frozen=True)
class StoredTable:
    """A typed table in the system of record."""

    table: str
    types: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The table's schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


STUDENT_MASTER = StoredTable(
    "student_master",
    {
        "student_id": "bigint",
        "district": "string",
        "local_student_id": "string",
        "state_student_id": "string",
        "given_name": "string",
        "family_name": "string",
        "birth_date": "date",
        "student_active": "int",
    },
)
RESULTS = StoredTable(
    "test_results",
    {
        "result_id": "bigint",
        "student_id": "bigint",
        "assessment_date": "timestamp_ntz",
        "assessment_type": "int",
        "scale_score": "int",
        "last_changed": "timestamp_ntz",
        "last_changed_by": "string",
    },
)
ACCOMMODATIONS = StoredTable(
    "accommodations",
    {
        "student_id": "bigint",
        "accommodation_code": "int",
        "assessment_type": "int",
        "last_changed": "timestamp_ntz",
        "last_changed_by": "string",
        "remarks": "string",
    },
)
CORRECTION_REQUESTS = StoredTable(
    "correction_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "request_kind": "string",
        "district": "string",
        "requested_by": "string",
        "from_student_id": "bigint",
        "to_student_id": "bigint",
        "assessment_date": "timestamp_ntz",
        "assessment_types": "array<int>",
        "accommodation_code": "int",
        "changed_on": "date",
    },
)
INBOX = StoredTable(
    "inbox_files",
    {
        "file_id": "bigint",
        "district": "string",
        "feed": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)

STORED_TABLES = (STUDENT_MASTER, RESULTS, ACCOMMODATIONS, CORRECTION_REQUESTS, INBOX)
