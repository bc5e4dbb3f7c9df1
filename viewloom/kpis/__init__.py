"""Dashboard KPIs: audience, retention, platform, production and social."""
