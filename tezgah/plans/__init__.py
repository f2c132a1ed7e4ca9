"""Jobs: each reads the landed feed tables of a folder and plans one result."""
