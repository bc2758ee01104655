"""Query patterns shared by the operators: skew-resistant joins, global ordering and exact quantiles."""
