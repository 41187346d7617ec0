"""Query plans: the analyses, chart data, member analytics and jobs."""
