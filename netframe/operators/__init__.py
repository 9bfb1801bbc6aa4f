"""Generic operators: tables, graphs, chart data and dashboard queries."""
