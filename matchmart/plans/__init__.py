"""Table plans: staging, the normalised and warehouse layers, KPIs, checks and builds."""
