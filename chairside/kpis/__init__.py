"""KPIs for six business areas: revenue, treatments, quotes, lost appointments, new patients and billing."""
