"""Column lists and table schemas of the URL feature tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 79 numeric URL features of the stored feature table, in table order.
FEATURES: list[str] = [
    "querylength", "domain_token_count", "path_token_count", "avgdomaintokenlen",
    "longdomaintokenlen", "avgpathtokenlen", "tld", "charcompvowels", "charcompace",
    "ldl_url", "ldl_domain", "ldl_path", "ldl_filename", "ldl_getarg",
    "dld_url", "dld_domain", "dld_path", "dld_filename", "dld_getarg",
    "urllen", "domainlength", "pathlength", "subdirlen", "filenamelen", "fileextlen", "arglen",
    "pathurlratio", "argurlratio", "argdomanratio", "domainurlratio", "pathdomainratio", "argpathratio",
    "executable", "isporteighty", "numberofdotsinurl", "isipaddressindomainname",
    "charactercontinuityrate", "longestvariablevalue",
    "url_digitcount", "host_digitcount", "directory_digitcount", "file_name_digitcount",
    "extension_digitcount", "query_digitcount",
    "url_letter_count", "host_letter_count", "directory_lettercount", "filename_lettercount",
    "extension_lettercount", "query_lettercount",
    "longestpathtokenlength", "domain_longestwordlength", "path_longestwordlength",
    "subdirectory_longestwordlength", "arguments_longestwordlength",
    "url_sensitiveword", "urlqueries_variable", "spcharurl",
    "delimeter_domain", "delimeter_path", "delimeter_count",
    "numberrate_url", "numberrate_domain", "numberrate_directoryname", "numberrate_filename",
    "numberrate_extension", "numberrate_afterpath",
    "symbolcount_url", "symbolcount_domain", "symbolcount_directoryname", "symbolcount_filename",
    "symbolcount_extension", "symbolcount_afterpath",
    "entropy_url", "entropy_domain", "entropy_directoryname", "entropy_filename",
    "entropy_extension", "entropy_afterpath",
]

ID = "url_id"
LABEL = "label"
LOAD_TIME = "inserted_at"
SOURCE_FILE = "source_file"

# The 18 features the class correlation chart uses, in chart order.
CORRELATION_FEATURES: list[str] = [
    "urllen", "domain_token_count", "path_token_count", "avgdomaintokenlen", "avgpathtokenlen",
    "numberofdotsinurl", "entropy_url", "entropy_domain", "entropy_directoryname",
    "symbolcount_url", "symbolcount_domain", "symbolcount_directoryname",
    "numberrate_url", "numberrate_domain", "url_digitcount", "url_letter_count",
    "pathurlratio", "domainurlratio",
]

# Columns summarized by the describe report.
DESCRIBE_COLUMNS: list[str] = [
    "label", "urllen", "domain_token_count", "entropy_url", "symbolcount_url",
    "numberrate_url", "numberofdotsinurl",
]

# Entropy features drawn as class box plots.
BOXPLOT_FEATURES: list[str] = ["entropy_url", "entropy_domain", "entropy_filename"]

# Class codes and the names reports print for them.
PHISHING = 1
BENIGN = 0
LABEL_TEXT = {"phishing": PHISHING, "benign": BENIGN}


def urls_schema() -> T.StructType:
    """Schema of the stored feature table (`urls` and its cleaned copy)."""
    fields = [
        T.StructField(ID, T.LongType(), False),
        T.StructField(LABEL, T.ShortType(), False),
    ]
    fields += [T.StructField(f, T.DoubleType(), True) for f in FEATURES]
    fields += [
        T.StructField(LOAD_TIME, T.TimestampType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
    ]
    return T.StructType(fields)


MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("language", T.StringType(), True),
    T.StructField("split", T.StringType(), True),
    T.StructField("train_size", T.DoubleType(), True),
    T.StructField("accuracy", T.DoubleType(), True),
    T.StructField("precision", T.DoubleType(), True),
    T.StructField("recall", T.DoubleType(), True),
    T.StructField("f1", T.DoubleType(), True),
    T.StructField("confusion_matrix", T.ArrayType(T.ArrayType(T.LongType())), True),
    T.StructField("notes", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

MODEL_RUN_COLUMNS = [f.name for f in MODEL_RUNS_SCHEMA.fields]

PREPROCESSING_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("operation", T.StringType(), True),
    T.StructField("rows_before", T.LongType(), True),
    T.StructField("rows_after", T.LongType(), True),
    T.StructField("rows_affected", T.LongType(), True),
    T.StructField("detail", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

URL_SCORES_SCHEMA = T.StructType([
    T.StructField("url_id", T.LongType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("prediction", T.ShortType(), True),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
])
