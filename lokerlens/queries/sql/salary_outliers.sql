SELECT row_id, experience_group, salary
FROM ${fenced_salaries}
WHERE salary NOT BETWEEN low_fence AND high_fence
