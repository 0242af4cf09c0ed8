"""The online marketplace and its seller funnel: sources, staging models and quality rules."""
