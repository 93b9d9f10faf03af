"""Reports and jobs for a relational database of employees and their salary and title histories."""
