"""Composable DataFrame → DataFrame operators, planned by Catalyst."""
