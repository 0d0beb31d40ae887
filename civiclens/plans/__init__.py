"""End-to-end jobs: each takes input DataFrames (or a folder of tables) and
returns the chart- or report-ready DataFrame, lazily."""
