"""Lazy ``DataFrame -> DataFrame`` operators the jobs are composed from."""

from civiclens.operators.aggregate import (category_breakdown, conditional_summary, daily_counts,
                                           grouped_summary, monthly_counts, period_counts)
from civiclens.operators.anchors import (clamp_future_anchor, complete_month_end,
                                         latest_anchor, scalar_anchor, trailing_years_start)
from civiclens.operators.filters import (alias_filter, category_filter,
                                         category_frame, conditional_default, conform_columns,
                                         date_range_filter, drop_empty_measures, fill_defaults,
                                         lookup_label,
                                         project_columns, require_rows, tag_categories,
                                         with_point_coordinates, with_text_coordinates)
from civiclens.operators.quality import quality_report, union_reports, validation_report
from civiclens.operators.reshape import (entity_matrix, month_spine, unpivot_metrics,
                                         year_count_matrix, year_value_matrix)
from civiclens.operators.rolling import recency_rank, rolling_mean
from civiclens.operators.versions import current_versions, distinct_by_key

__all__ = [
    "alias_filter", "category_breakdown", "category_filter", "category_frame",
    "clamp_future_anchor", "complete_month_end", "conditional_default", "conditional_summary",
    "conform_columns", "current_versions", "daily_counts", "date_range_filter", "distinct_by_key",
    "drop_empty_measures", "entity_matrix", "fill_defaults", "grouped_summary", "latest_anchor",
    "lookup_label",
    "month_spine", "monthly_counts", "period_counts", "project_columns", "quality_report",
    "recency_rank", "require_rows", "rolling_mean", "scalar_anchor", "tag_categories",
    "trailing_years_start", "union_reports", "unpivot_metrics", "validation_report",
    "with_point_coordinates", "with_text_coordinates", "year_count_matrix", "year_value_matrix",
]
