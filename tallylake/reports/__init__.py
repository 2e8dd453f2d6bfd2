"""Read-only reports on the lake's history, totals, customers and merchants."""
