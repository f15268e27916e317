"""Graph analyses of the zones and bases connected by trips."""
