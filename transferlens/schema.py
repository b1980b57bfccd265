"""The transfer data model: column names, working types and value domains.

A *transfer* is one GP2GP conversation in which a patient record moves from a
sending practice to a requesting practice.  The daily transfer files carry 21
nullable columns; every report reads them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the transfer table, in stored order.
CONVERSATION_ID = "conversation_id"
DATE_REQUESTED = "date_requested"
LAST_SENDER_MESSAGE_TIMESTAMP = "last_sender_message_timestamp"
REQUESTING_PRACTICE_ASID = "requesting_practice_asid"
REQUESTING_PRACTICE_NAME = "requesting_practice_name"
REQUESTING_SUPPLIER = "requesting_supplier"
REQUESTING_PRACTICE_ODS_CODE = "requesting_practice_ods_code"
REQUESTING_PRACTICE_SICBL_ODS_CODE = "requesting_practice_sicbl_ods_code"
REQUESTING_PRACTICE_SICBL_NAME = "requesting_practice_sicbl_name"
SENDING_PRACTICE_ASID = "sending_practice_asid"
SENDING_PRACTICE_NAME = "sending_practice_name"
SENDING_SUPPLIER = "sending_supplier"
SENDING_PRACTICE_ODS_CODE = "sending_practice_ods_code"
SENDING_PRACTICE_SICBL_ODS_CODE = "sending_practice_sicbl_ods_code"
SENDING_PRACTICE_SICBL_NAME = "sending_practice_sicbl_name"
SLA_DURATION = "sla_duration"
STATUS = "status"
FAILURE_REASON = "failure_reason"
FINAL_ERROR_CODES = "final_error_codes"
SENDER_ERROR_CODES = "sender_error_codes"
INTERMEDIATE_ERROR_CODES = "intermediate_error_codes"

ERROR_CODE_LISTS = (FINAL_ERROR_CODES, SENDER_ERROR_CODES, INTERMEDIATE_ERROR_CODES)

_STRING_COLUMNS = (
    CONVERSATION_ID,
    REQUESTING_PRACTICE_ASID,
    REQUESTING_PRACTICE_NAME,
    REQUESTING_SUPPLIER,
    REQUESTING_PRACTICE_ODS_CODE,
    REQUESTING_PRACTICE_SICBL_ODS_CODE,
    REQUESTING_PRACTICE_SICBL_NAME,
    SENDING_PRACTICE_ASID,
    SENDING_PRACTICE_NAME,
    SENDING_SUPPLIER,
    SENDING_PRACTICE_ODS_CODE,
    SENDING_PRACTICE_SICBL_ODS_CODE,
    SENDING_PRACTICE_SICBL_NAME,
    STATUS,
    FAILURE_REASON,
)

_ERROR_LIST = T.ArrayType(T.LongType(), containsNull=True)

# The working schema every operator assumes: all 21 columns nullable.
TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField(CONVERSATION_ID, T.StringType()),
        T.StructField(DATE_REQUESTED, T.TimestampNTZType()),
        T.StructField(LAST_SENDER_MESSAGE_TIMESTAMP, T.TimestampNTZType()),
        T.StructField(REQUESTING_PRACTICE_ASID, T.StringType()),
        T.StructField(REQUESTING_PRACTICE_NAME, T.StringType()),
        T.StructField(REQUESTING_SUPPLIER, T.StringType()),
        T.StructField(REQUESTING_PRACTICE_ODS_CODE, T.StringType()),
        T.StructField(REQUESTING_PRACTICE_SICBL_ODS_CODE, T.StringType()),
        T.StructField(REQUESTING_PRACTICE_SICBL_NAME, T.StringType()),
        T.StructField(SENDING_PRACTICE_ASID, T.StringType()),
        T.StructField(SENDING_PRACTICE_NAME, T.StringType()),
        T.StructField(SENDING_SUPPLIER, T.StringType()),
        T.StructField(SENDING_PRACTICE_ODS_CODE, T.StringType()),
        T.StructField(SENDING_PRACTICE_SICBL_ODS_CODE, T.StringType()),
        T.StructField(SENDING_PRACTICE_SICBL_NAME, T.StringType()),
        T.StructField(SLA_DURATION, T.LongType()),
        T.StructField(STATUS, T.StringType()),
        T.StructField(FAILURE_REASON, T.StringType()),
        T.StructField(FINAL_ERROR_CODES, _ERROR_LIST),
        T.StructField(SENDER_ERROR_CODES, _ERROR_LIST),
        T.StructField(INTERMEDIATE_ERROR_CODES, _ERROR_LIST),
    ]
)

TRANSFER_COLUMNS = tuple(f.name for f in TRANSFER_SCHEMA.fields)

# Stored types accepted for each column besides the working type.  Durations
# are written as unsigned 64-bit integers by some producers, which Spark reads
# as decimal(20,0); they are cast to bigint on read.
ACCEPTED_STORED_TYPES: dict[str, tuple[T.DataType, ...]] = {
    SLA_DURATION: (T.LongType(), T.DecimalType(20, 0), T.IntegerType(), T.ShortType(), T.ByteType()),
}

# Hidden columns that carry table order: the file a row came from and its
# 0-based position in that file.
ORDER_FILE = "_source_file"
ORDER_ROW = "_source_row"
ORDER_COLUMNS = (ORDER_FILE, ORDER_ROW)

# Transfer statuses, as stored and compared exactly.
INTEGRATED_ON_TIME = "Integrated on time"
TECHNICAL_FAILURE = "Technical failure"
PROCESS_FAILURE = "Process failure"
UNCLASSIFIED_FAILURE = "Unclassified failure"
STATUSES = (INTEGRATED_ON_TIME, TECHNICAL_FAILURE, PROCESS_FAILURE, UNCLASSIFIED_FAILURE)

# Failure reasons, as stored.  Only two of them drive the integration-time
# report; "Transferred, not integrated, with error" is a distinct value.
FAILURE_REASONS = (
    "Integrated late",
    "Final error",
    "Transferred, not integrated",
    "Request not acknowledged",
    "Core extract not sent",
    "Contains fatal sender error",
    "COPC(s) not sent",
    "COPC(s) not acknowledged",
    "Transferred, not integrated, with error",
    "Ambiguous COPC messages",
)
INTEGRATED_LATE = "Integrated late"
TRANSFERRED_NOT_INTEGRATED = "Transferred, not integrated"

# GP2GP error codes and their short descriptions; any other code is unknown.
ERROR_CODE_DESCRIPTIONS: dict[int, str] = {
    6: "Not at surgery",
    7: "GP2GP disabled",
    9: "Unexpected EHR",
    10: "Failed to generate",
    11: "Failed to integrate",
    12: "Duplicate EHR",
    13: "Config issue",
    14: "Req not LM compliant",
    15: "ABA suppressed",
    17: "ABA wrong patient",
    18: "Req malformed",
    19: "Unauthorised req",
    20: "Spine error",
    21: "Extract malformed",
    23: "Sender not LM compliant",
    24: "SDS lookup",
    25: "Timeout",
    26: "Filed as attachment",
    28: "Wrong patient",
    29: "LM reassembly",
    30: "LM general failure",
    31: "Missing LM",
    99: "Unexpected",
}
UNKNOWN_ERROR_CODE = "Unknown error code"

# Service-level bands of the integration time, in seconds (upper bounds inclusive).
THREE_DAYS_IN_SECONDS = 3 * 24 * 60 * 60
EIGHT_DAYS_IN_SECONDS = 8 * 24 * 60 * 60
WITHIN_3_DAYS = "WITHIN_3_DAYS"
WITHIN_8_DAYS = "WITHIN_8_DAYS"
BEYOND_8_DAYS = "BEYOND_8_DAYS"

# The four reports, by their exact names.
TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY = "TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY"
TRANSFER_LEVEL_TECHNICAL_FAILURES = "TRANSFER_LEVEL_TECHNICAL_FAILURES"
SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES = "SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES"
TRANSFER_DETAILS_BY_HOUR = "TRANSFER_DETAILS_BY_HOUR"
REPORT_NAMES = (
    TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY,
    TRANSFER_LEVEL_TECHNICAL_FAILURES,
    SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES,
    TRANSFER_DETAILS_BY_HOUR,
)

# Storage layout versions of the transfer store and the report store.
TRANSFER_DATA_VERSION = "v11"
REPORTS_VERSION = "v5"
