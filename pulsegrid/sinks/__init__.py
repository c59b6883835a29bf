"""Writers for topics, lakes, serving tables and relational tables."""
