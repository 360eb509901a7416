-- uses: first_pass_quality
FROM first_pass_quality
