"""Graph analyses of the links between customers and merchants."""
